-- An aggregate: the exact mean of net_weight_kg, rounded half up to grams.
CAST(
    sign(sum(net_weight_kg))
    * ((2 * abs(sum((net_weight_kg * 1000)::BIGINT)) + count(*)) // (2 * count(*)))::BIGINT * 0.001
    AS DECIMAL(12, 3)
)
