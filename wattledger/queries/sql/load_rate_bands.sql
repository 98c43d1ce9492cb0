SELECT * EXCLUDE (as_of) FROM dated_rate_bands WHERE as_of = DATE 'infinity'
