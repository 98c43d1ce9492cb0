SELECT * EXCLUDE (as_of) FROM dated_bank_slips WHERE as_of = DATE 'infinity'
