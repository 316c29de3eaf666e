-- uses: payout_breakdown
SELECT address, fsum(amount) AS earnings,
       array_to_string(list_sort(list(DISTINCT CASE WHEN via = '' THEN origin ELSE 'lp' END)), ',') AS reasons
FROM payout_breakdown
GROUP BY address
