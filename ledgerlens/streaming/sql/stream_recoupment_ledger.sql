-- uses: recoupment_ledger
SELECT * FROM recoupment_ledger
