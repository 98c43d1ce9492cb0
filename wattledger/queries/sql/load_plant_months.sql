SELECT * EXCLUDE (as_of) FROM dated_plant_months WHERE as_of = DATE 'infinity'
