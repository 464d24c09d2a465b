-- The current facilities with a valid point, which `unit` gives as a vector of length 1.
-- uses: current_facilities
SELECT
    *,
    [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS unit
FROM current_facilities
WHERE latitude IS NOT NULL
