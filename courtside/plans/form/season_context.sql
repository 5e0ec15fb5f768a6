WITH {{season_context}}
SELECT * FROM season_ctx
