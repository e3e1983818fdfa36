-- Dead letters per reject reason and source system.
SELECT reject_reason, source_system, count(*) AS records
FROM validated WHERE reject_reason IS NOT NULL GROUP BY reject_reason, source_system
