SELECT * FROM tweet WHERE text LIKE '%the%'
