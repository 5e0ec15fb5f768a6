{{events}},
cur AS (
  SELECT event.id AS game_id, * FROM ev
  WHERE event.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event.id ORDER BY fetched_at DESC, file_name DESC, position DESC) = 1
)
