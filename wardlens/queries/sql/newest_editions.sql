-- uses: known_releases
SELECT *
FROM known_releases
QUALIFY row_number() OVER (
    PARTITION BY entity_id, period, metric ORDER BY published_at DESC, release_id DESC
) = 1
