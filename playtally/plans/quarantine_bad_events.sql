-- Rows failing validation with the first failing check.
SELECT event_id, user_id, event_time, received_time, event_name, app_version, parameters, reason
FROM (
  SELECT *,
         CASE WHEN NOT payload_valid THEN 'invalid_payload'
              WHEN event_time < TIMESTAMP '2020-01-01 00:00:00'
                   OR epoch(event_time) - epoch(received_time) > 86400 THEN 'bad_time'
              WHEN event_name <> lower(trim(event_name)) THEN 'bad_name'
              WHEN app_version = '' OR app_version <> trim(app_version) THEN 'bad_version'
         END AS reason
  FROM evt
) WHERE reason IS NOT NULL
