-- Per key the newest tombstone or well-formed record of the topic; tombstones delete the key.
SELECT record_key, r.sku AS sku, r.location_id AS location_id, r.on_hand AS on_hand, r.reserved AS reserved,
       r.in_transit AS in_transit, r.last_updated AS last_updated, r.version AS version, r.log_offset AS last_offset,
       r.available_to_sell AS available_to_sell, r.total_quantity AS total_quantity
FROM (
  SELECT record_key, arg_max(c, struct_pack(o := log_offset, p := log_partition)) AS r
  FROM (
    SELECT record_key, log_offset, log_partition,
           struct_pack(tombstone := false, log_offset := log_offset, sku := sku, location_id := location_id, on_hand := on_hand,
                       reserved := reserved, in_transit := in_transit, last_updated := last_updated, version := version,
                       available_to_sell := available_to_sell, total_quantity := total_quantity) AS c
    FROM decoded_topic WHERE parse_error IS NULL
    UNION ALL
    SELECT record_key, log_offset, log_partition,
           struct_pack(tombstone := true, log_offset := log_offset, sku := NULL::VARCHAR, location_id := NULL::VARCHAR,
                       on_hand := NULL::BIGINT, reserved := NULL::BIGINT, in_transit := NULL::BIGINT,
                       last_updated := NULL::TIMESTAMPTZ, version := NULL::BIGINT, available_to_sell := NULL::BIGINT,
                       total_quantity := NULL::BIGINT)
    FROM stock_topic WHERE value IS NULL
  ) candidates
  GROUP BY record_key
) newest
WHERE NOT r.tombstone
