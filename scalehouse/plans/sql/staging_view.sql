-- The Silver rows that pass both quality flags.
WITH flagged AS {{silver_build}}
SELECT * FROM {{gated_and_typed}}
