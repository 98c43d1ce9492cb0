SELECT * EXCLUDE (as_of) FROM dated_ledger WHERE as_of = DATE 'infinity'
