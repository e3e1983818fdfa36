-- Stock-level topic records with a value, decoded into typed stock columns; parse_error marks
-- values that are not one JSON object or have a field of the wrong kind.
SELECT log_partition, log_offset, record_key,
  CASE WHEN parse_error IS NULL THEN sku END AS sku,
  CASE WHEN parse_error IS NULL THEN location_id END AS location_id,
  CASE WHEN parse_error IS NULL THEN on_hand END AS on_hand,
  CASE WHEN parse_error IS NULL THEN reserved END AS reserved,
  CASE WHEN parse_error IS NULL THEN in_transit END AS in_transit,
  CASE WHEN parse_error IS NULL THEN last_updated END AS last_updated,
  CASE WHEN parse_error IS NULL THEN version END AS version,
  CASE WHEN parse_error IS NULL THEN available_to_sell END AS available_to_sell,
  CASE WHEN parse_error IS NULL THEN total_quantity END AS total_quantity,
  parse_error
FROM (
  SELECT *,
    CASE WHEN NOT is_object
      OR (json_field_on_hand IS NOT NULL AND on_hand IS NULL)
      OR (json_field_reserved IS NOT NULL AND reserved IS NULL)
      OR (json_field_in_transit IS NOT NULL AND in_transit IS NULL)
      OR (json_field_version IS NOT NULL AND version IS NULL)
      OR (json_field_available_to_sell IS NOT NULL AND available_to_sell IS NULL)
      OR (json_field_total_quantity IS NOT NULL AND total_quantity IS NULL)
      OR (lu_present AND last_updated IS NULL) THEN 'malformed_json' END AS parse_error
  FROM (
    SELECT log_partition, log_offset, record_key, is_object,
      json_extract_string(value, '$.sku') AS sku,
      json_extract_string(value, '$.locationId') AS location_id,
      CASE WHEN json_type(value, '$.onHand') <> 'NULL' THEN json_type(value, '$.onHand') END AS json_field_on_hand,
CASE
            WHEN json_type(value, '$.onHand') IS NULL OR json_type(value, '$.onHand') = 'NULL' THEN NULL
            WHEN json_type(value, '$.onHand') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.onHand') AS BIGINT)
            WHEN json_type(value, '$.onHand') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.onHand'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.onHand') AS BIGINT)
          END AS on_hand,
      CASE WHEN json_type(value, '$.reserved') <> 'NULL' THEN json_type(value, '$.reserved') END AS json_field_reserved,
CASE
            WHEN json_type(value, '$.reserved') IS NULL OR json_type(value, '$.reserved') = 'NULL' THEN NULL
            WHEN json_type(value, '$.reserved') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.reserved') AS BIGINT)
            WHEN json_type(value, '$.reserved') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.reserved'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.reserved') AS BIGINT)
          END AS reserved,
      CASE WHEN json_type(value, '$.inTransit') <> 'NULL' THEN json_type(value, '$.inTransit') END AS json_field_in_transit,
CASE
            WHEN json_type(value, '$.inTransit') IS NULL OR json_type(value, '$.inTransit') = 'NULL' THEN NULL
            WHEN json_type(value, '$.inTransit') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.inTransit') AS BIGINT)
            WHEN json_type(value, '$.inTransit') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.inTransit'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.inTransit') AS BIGINT)
          END AS in_transit,
      CASE WHEN json_type(value, '$.version') <> 'NULL' THEN json_type(value, '$.version') END AS json_field_version,
CASE
            WHEN json_type(value, '$.version') IS NULL OR json_type(value, '$.version') = 'NULL' THEN NULL
            WHEN json_type(value, '$.version') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.version') AS BIGINT)
            WHEN json_type(value, '$.version') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.version'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.version') AS BIGINT)
          END AS version,
      CASE WHEN json_type(value, '$.availableToSell') <> 'NULL' THEN json_type(value, '$.availableToSell') END AS json_field_available_to_sell,
CASE
            WHEN json_type(value, '$.availableToSell') IS NULL OR json_type(value, '$.availableToSell') = 'NULL' THEN NULL
            WHEN json_type(value, '$.availableToSell') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.availableToSell') AS BIGINT)
            WHEN json_type(value, '$.availableToSell') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.availableToSell'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.availableToSell') AS BIGINT)
          END AS available_to_sell,
      CASE WHEN json_type(value, '$.totalQuantity') <> 'NULL' THEN json_type(value, '$.totalQuantity') END AS json_field_total_quantity,
CASE
            WHEN json_type(value, '$.totalQuantity') IS NULL OR json_type(value, '$.totalQuantity') = 'NULL' THEN NULL
            WHEN json_type(value, '$.totalQuantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.totalQuantity') AS BIGINT)
            WHEN json_type(value, '$.totalQuantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.totalQuantity'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.totalQuantity') AS BIGINT)
          END AS total_quantity,
      json_type(value, '$.lastUpdated') IS NOT NULL AND json_type(value, '$.lastUpdated') <> 'NULL' AS lu_present,
      CASE
        WHEN json_type(value, '$.lastUpdated') IS NULL OR json_type(value, '$.lastUpdated') = 'NULL' THEN NULL
        WHEN json_type(value, '$.lastUpdated') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.lastUpdated'), '([0-9]{4}|-[0-9]{4,6}|\+[0-9]{5,6})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
          THEN TRY_CAST(regexp_replace(json_extract_string(value, '$.lastUpdated'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
        WHEN json_type(value, '$.lastUpdated') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND t_number <> ''
          THEN CAST(make_timestamp(
                 CAST(trunc(CAST(t_number AS DECIMAL(38, 9))) AS BIGINT) * 1000000
                 + CAST(trunc((CAST(t_number AS DECIMAL(38, 9)) - trunc(CAST(t_number AS DECIMAL(38, 9)))) * 1000000) AS BIGINT)
               ) AS TIMESTAMPTZ)
      END AS last_updated
    FROM (
      SELECT *, regexp_extract(value, '"lastUpdated"\s*:\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS t_number
      FROM (
        SELECT log_partition, log_offset, record_key,
               CASE WHEN json_valid(value) THEN value END AS value,
               CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
        FROM stock_topic WHERE value IS NOT NULL
      ) v
    ) w
  ) x
) y
