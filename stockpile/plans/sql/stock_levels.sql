-- Current stock per key: the changelog row with the highest version.
SELECT c.* FROM changelog c
JOIN (SELECT record_key, max(version) AS version FROM changelog GROUP BY record_key) m USING (record_key, version)
