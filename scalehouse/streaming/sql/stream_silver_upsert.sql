-- However it is streamed, Silver ends as the batch build.
SELECT * FROM {{silver_build}}
