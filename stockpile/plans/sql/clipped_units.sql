-- Units the zero floor discarded per key and the events where it bit.
SELECT record_key,
       sum(greatest(0, -(prev_h + dh))) AS clipped_on_hand,
       sum(greatest(0, -(prev_r + dr))) AS clipped_reserved,
       sum(greatest(0, -(prev_t + dt))) AS clipped_in_transit,
       count(*) FILTER (WHERE prev_h + dh < 0 OR prev_r + dr < 0 OR prev_t + dt < 0) AS clipped_events
FROM fold_steps
GROUP BY record_key
