SELECT * EXCLUDE (as_of, _ingested_at) FROM dated_aging WHERE as_of = DATE 'infinity'
