-- Accepted status messages: valid UTF-8, one JSON object, required fields present, a valid ISO-8601 event time (to UTC).
WITH decoded AS (
  SELECT message_id, publish_time, value, try(decode(value)) AS txt FROM status_messages),
fields AS (
  SELECT message_id, publish_time, value,
    json_extract_string(txt, '$.event_id') AS event_id, json_extract_string(txt, '$.event_time') AS event_time_text,
    json_extract_string(txt, '$.payment_id') AS payment_id, json_extract_string(txt, '$.trx_id') AS trx_id,
    json_extract_string(txt, '$.status') AS status, json_extract_string(txt, '$.reason') AS reason,
    regexp_extract(json_extract_string(txt, '$.event_time'), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:?\d{2})?$', 1) AS local_part,
    regexp_extract(json_extract_string(txt, '$.event_time'), '^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:?\d{2})?$', 2) AS offset_part
  FROM decoded
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'),
timed AS (
  SELECT *, CASE WHEN local_part <> '' AND CAST(substr(local_part, 12, 2) AS INTEGER) < 24 THEN
      TRY_CAST(replace(local_part, 'T', ' ') AS TIMESTAMP)
      - to_minutes(CASE WHEN offset_part IN ('', 'Z') THEN 0
          ELSE (CASE WHEN substr(offset_part, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(replace(offset_part, ':', ''), 2, 2) AS INTEGER) * 60
                + CAST(substr(replace(offset_part, ':', ''), 4, 2) AS INTEGER)) END) END AS event_time
  FROM fields),
accepted AS (
  SELECT message_id, publish_time, value, event_id, event_time, payment_id, trx_id, status, reason FROM timed
  WHERE event_id IS NOT NULL AND event_time_text IS NOT NULL AND payment_id IS NOT NULL AND trx_id IS NOT NULL
    AND status IS NOT NULL AND event_time IS NOT NULL)
SELECT event_id, count(*) AS copies, min(publish_time) AS first_publish, max(publish_time) AS last_publish,
  min(value) = max(value) AS identical
FROM accepted GROUP BY event_id HAVING count(*) > 1
