-- Valid events per event type.
SELECT event_type, count(*) AS events FROM validated WHERE reject_reason IS NULL GROUP BY event_type
