WITH {{calendar}}
SELECT * FROM calendar
