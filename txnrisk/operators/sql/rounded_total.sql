-- The shortest decimal form of the double `total`, rounded half-up to thousandths.
coalesce(round(TRY_CAST(total::VARCHAR AS DECIMAL(38, 24)), 3)::VARCHAR::DOUBLE, total)
