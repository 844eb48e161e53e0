-- uses: recoupment_ledger
SELECT l.*, brl.exchange_rate AS brl_rate, mxn.exchange_rate AS mxn_rate,
       payment_owed::DOUBLE / nullif(brl_rate, 0)::DOUBLE AS payment_brl,
       payment_owed::DOUBLE / nullif(mxn_rate, 0)::DOUBLE AS payment_mxn
FROM recoupment_ledger l
JOIN fx_rates brl ON brl.currency = 'BRL' AND brl.rate_month = ledger_month
JOIN fx_rates mxn ON mxn.currency = 'MXN' AND mxn.rate_month = ledger_month
