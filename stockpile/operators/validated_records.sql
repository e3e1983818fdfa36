-- Every event log record decoded and validated: payload fields and the first reject reason.
-- Blank means empty or only Java white space; a lone no-break space is not blank.
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, record_key, record_ts, value FROM event_log
), parsed AS (
  SELECT *,
    value IS NULL
      OR regexp_full_match(value, '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*')
      OR regexp_full_match(value, '\s*null\s*') AS tombstone,
    CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM records
), fields AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(value, '$.quantityDelta') END AS q_type,
    CASE WHEN is_object THEN json_extract_string(value, '$.quantityDelta') END AS q_text,
    CASE WHEN is_object THEN json_type(value, '$.timestamp') END AS t_type,
    CASE WHEN is_object THEN json_extract_string(value, '$.timestamp') END AS t_text,
    CASE WHEN is_object THEN regexp_extract(value, '"timestamp"\s*:\s*(-?[0-9]+(\.[0-9]+)?)', 1) END AS t_number,
    CASE WHEN is_object THEN json_extract_string(value, '$.eventId') END AS f_event_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.eventType') END AS f_event_type,
    CASE WHEN is_object THEN json_extract_string(value, '$.sku') END AS f_sku,
    CASE WHEN is_object THEN json_extract_string(value, '$.locationId') END AS f_location_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.sourceSystem') END AS f_source_system,
    CASE WHEN is_object THEN json_extract_string(value, '$.correlationId') END AS f_correlation_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.userId') END AS f_user_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.reason') END AS f_reason
  FROM parsed
), typed AS (
  SELECT *,
    CASE
      WHEN q_type IS NULL OR q_type = 'NULL' THEN 0
      WHEN q_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(q_text AS BIGINT)
      WHEN q_type = 'VARCHAR' AND regexp_full_match(q_text, '-?[0-9]+') THEN TRY_CAST(q_text AS BIGINT)
    END AS q_value,
    CASE
      WHEN t_type IS NULL OR t_type = 'NULL' THEN NULL
      WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text, '([0-9]{4}|-[0-9]{4,6}|\+[0-9]{5,6})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN TRY_CAST(regexp_replace(t_text, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
      WHEN t_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND t_number <> ''
        THEN CAST(make_timestamp(
               CAST(trunc(CAST(t_number AS DECIMAL(38, 9))) AS BIGINT) * 1000000
               + CAST(trunc((CAST(t_number AS DECIMAL(38, 9)) - trunc(CAST(t_number AS DECIMAL(38, 9)))) * 1000000) AS BIGINT)
             ) AS TIMESTAMPTZ)
    END AS t_value
  FROM fields
), decoded AS (
  SELECT *,
    CASE
      WHEN tombstone THEN 'null_event'
      WHEN NOT is_object THEN 'malformed_json'
      WHEN q_value IS NULL THEN 'malformed_json'
      WHEN t_type IS NOT NULL AND t_type <> 'NULL' AND t_value IS NULL THEN 'malformed_json'
      WHEN f_event_type IS NOT NULL AND f_event_type NOT IN
        ('RECEIPT', 'TRANSFER_IN', 'TRANSFER_OUT', 'ADJUSTMENT', 'SALE', 'RETURN', 'RESERVATION', 'RELEASE', 'FULFILLMENT')
        THEN 'unknown_event_type'
    END AS decode_error
  FROM typed
)
SELECT log_partition, log_offset, record_key, record_ts,
  CASE WHEN decode_error IS NULL THEN f_event_id END AS event_id,
  CASE WHEN decode_error IS NULL THEN f_event_type END AS event_type,
  CASE WHEN decode_error IS NULL THEN f_sku END AS sku,
  CASE WHEN decode_error IS NULL THEN f_location_id END AS location_id,
  CASE WHEN decode_error IS NULL THEN q_value END AS quantity_delta,
  CASE WHEN decode_error IS NULL THEN f_source_system END AS source_system,
  CASE WHEN decode_error IS NULL THEN t_value END AS event_ts,
  CASE WHEN decode_error IS NULL THEN f_correlation_id END AS correlation_id,
  CASE WHEN decode_error IS NULL THEN f_user_id END AS user_id,
  CASE WHEN decode_error IS NULL THEN f_reason END AS reason,
  CASE
    WHEN decode_error IS NOT NULL THEN decode_error
    WHEN f_event_id IS NULL OR regexp_full_match(f_event_id, '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*') THEN 'missing_event_id'
    WHEN f_sku IS NULL OR regexp_full_match(f_sku, '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*') THEN 'missing_sku'
    WHEN f_location_id IS NULL OR regexp_full_match(f_location_id, '[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]*') THEN 'missing_location_id'
    WHEN f_event_type IS NULL THEN 'missing_event_type'
  END AS reject_reason
FROM decoded
