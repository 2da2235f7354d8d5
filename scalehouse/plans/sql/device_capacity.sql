-- An expression: the rated capacity of device_id in kilograms, 0 if unknown.
coalesce((MAP {1: 5000, 2: 10000, 3: 2000})[
    try_cast(regexp_extract(device_id, '^[^-]*-[^-]*- *(\+?\d+) *(-|$)', 1) AS INT)
], 0)
