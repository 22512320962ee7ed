-- uses: winning_changes, decimal_factors
-- The current sales items with their true value.
SELECT w.*, coalesce(d.factor, 1.0) AS factor,
    (menge::DECIMAL(19, 3) * netpr * coalesce(d.factor, 1.0))::DECIMAL(20, 6) AS item_value
FROM winning_changes w
LEFT JOIN decimal_factors d ON listed_currency = waerk
