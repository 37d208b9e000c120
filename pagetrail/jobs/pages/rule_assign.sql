SELECT * EXCLUDE (place) FROM animated
