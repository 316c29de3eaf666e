-- uses: reported_stakes closing_rows
WITH reported AS (
    SELECT staking_contract, sum(stake) AS staked, count(*) AS stakers,
           count(*) FILTER (stake < 0) AS overdrawn_stakers,
           (SELECT coalesce(sum(closing_shares), 0) FROM closing_rows WHERE address = staking_contract) AS shares_held,
           (SELECT count(*) FROM closing_rows WHERE address = staking_contract) AS pools
    FROM (SELECT staking_contract, staker, sum(stake_delta) AS stake FROM reported_stakes GROUP BY ALL)
    GROUP BY staking_contract
)
SELECT *, shares_held - staked AS gap,
       staking_contract IN (SELECT address FROM known_addresses WHERE address_role = 'excluded_staking') AS excluded
FROM reported
