SELECT * FROM snapshot_decode
WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND on_ground IS NOT NULL AND spi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, last_contact ORDER BY response_id DESC, vector_pos DESC) = 1
