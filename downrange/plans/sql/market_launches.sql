SELECT * FROM {{silver_launches}} WHERE {{in_market}}
