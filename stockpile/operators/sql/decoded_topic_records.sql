-- Every topic record with a value, decoded.
SELECT * FROM decoded_topic
