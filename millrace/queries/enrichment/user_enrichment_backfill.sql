SELECT * EXCLUDE (mode) FROM publications WHERE mode = 'json'
