WITH {{events}}
SELECT file_name, fetched_at, request_date, position, event.id AS event_id,
       event.status.type.description AS status,
       CASE WHEN regexp_full_match(event.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2})?)?Z?')
            THEN try_cast(regexp_replace(event.date, 'Z$', '') AS TIMESTAMP) END AS event_time
FROM ev
