"""Royalty accounting: build accruals, ledgers, statements and audits from sales feeds."""
