-- Every record with its reject reason (null when valid).
SELECT * FROM validated
