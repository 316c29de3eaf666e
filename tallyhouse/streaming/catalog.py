"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from tallyhouse.streaming import logs, pools, rewards, users
from tallyhouse.streaming.job import StreamJob

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "log_decode": logs.LogDecoder,
    "pool_registry": pools.PoolRegistry,
    "latest_reserves": pools.LatestReserves,
    "hourly_flows": pools.HourlyFlows,
    "liquidity_drains": pools.LiquidityDrains,
    "collectible_users": users.CollectibleUsers,
    "first_contacts": users.FirstContacts,
    "caller_sessions": users.CallerSessions,
    "stake_matches": rewards.StakeMatches,
    "position_rewards": rewards.LiveRewards,
}
