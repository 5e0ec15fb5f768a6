WITH {{outcomes}}
SELECT * FROM outcomes
