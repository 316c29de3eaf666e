-- uses: reported_stakes
SELECT * EXCLUDE (is_excluded) FROM reported_stakes WHERE NOT is_excluded
