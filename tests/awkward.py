"""A synthetic ledger of a few hundred rows that covers every valid edge case, plus deliberately malformed rows."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from random import Random

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.terms import Terms
from tests.chain import (
    COLLECTIBLE,
    EXCLUDED_STAKING,
    FRONT,
    HUB,
    ROUTER,
    START,
    TRIMMED_POOL,
    V1_FACTORY,
    VAULT,
    Chain,
    address,
    signature,
    encode_word,
)

X, Y, Z, W, FAR = map(address, ["x", "y", "z", "w", "far"])
USERS = [address(f"person {i}") for i in range(9)]
STAKING_CONTRACTS = [address(f"farm {i}") for i in range(3)]
V1_POOLS = {address("v1 x"): X, TRIMMED_POOL: Y}
V2_POOLS = {
    address("hub x"): (HUB, X),
    address("x hub"): (X, HUB),
    address("y hub"): (Y, HUB),
    address("hub hub"): (HUB, HUB),
    address("x y"): (X, Y),
    address("y x"): (Y, X),
    address("x x"): (X, X),
    address("z y"): (Z, Y),
    address("z w"): (Z, W),
    address("far w"): (FAR, W),
    address("overflowing"): (HUB, Z),
}
HOLDERS = [
    *USERS,
    *STAKING_CONTRACTS,
    *STAKING_CONTRACTS,
    VAULT,
    EXCLUDED_STAKING,
    ROUTER,
    address("hub x"),
]


def build_edge_case_chain(seed: int = 1, num_blocks: int = 90) -> Chain:
    random = Random(seed)
    chain = Chain()
    _add_pool_creations(chain)
    month_starts = [datetime(2020, month, 1, tzinfo=UTC) for month in (6, 7, 8, 9)]
    timestamps = [
        START + timedelta(seconds=random.randrange(1, 150 * 86400))
        for _ in range(num_blocks)
    ]
    nearby_timestamps = [
        ts + timedelta(seconds=random.choice([1, 3600, 3601]))
        for ts in timestamps[: num_blocks // 3]
    ]
    for ts in sorted(
        {
            *timestamps,
            *nearby_timestamps,
            *month_starts,
            Terms.cutoff - timedelta(seconds=1),
        }
    ):
        chain.at(ts)
        for _ in range(random.randint(3, 12)):
            action = random.choice(
                [
                    _add_sync,
                    _add_sync,
                    _add_trade,
                    _add_share_transfer,
                    _add_share_transfer,
                    _add_stake_event,
                    _add_token_transfer,
                    _add_call,
                ]
            )
            action(chain, random)
    chain.sync(address("overflowing"), UNITS_PER_COIN, 2**256 - 1).sync(
        address("overflowing"), 10**29, 1
    )
    _add_malformed_rows(chain.at(40))
    _add_share_token_pools(chain.at(45))
    chain.at(50).call(address("indirect"), STAKING_CONTRACTS[0]).call(
        STAKING_CONTRACTS[0], ROUTER, trace_address="0"
    )
    chain.mint(address("x y"), address("passer-by"), 5).burn(
        address("x y"), address("passer-by"), 5
    )
    for rows in (chain.logs, chain.transfers, chain.traces):
        rows += random.choices(rows, k=len(rows) // 5)
        random.shuffle(rows)
    return chain


def _random_amount(random: Random) -> int:
    return random.choice(
        [
            0,
            1,
            UNITS_PER_COIN,
            *(random.randrange(10**digits) for digits in (18, 19, 20, 20, 21, 22)),
        ]
    )


def _add_pool_creations(chain: Chain) -> None:
    chain.sync(address("hub x"), 3, 5).mint(address("hub x"), USERS[0], 1)
    for pool, token in V1_POOLS.items():
        chain.v1_pool(pool, token)
    for pool, tokens in V2_POOLS.items():
        chain.v2_pool(pool, *tokens)
    chain.v1_pool(address("x y"), Z).v2_pool(address("v1 x"), HUB, X).v2_pool(
        address("hub x"), HUB, Y
    )
    chain.emit(V1_FACTORY, "PairCreated", X, Y, address("wrong factory"), 1).v1_pool(
        ROUTER, W
    )


def _add_share_token_pools(chain: Chain) -> None:
    """Add pools that price the share tokens of a v1 and a v2 pool, and pools linked through those tokens."""
    for share_token in (address("v1 x"), address("x y")):
        hub_pool = address(f"hub {share_token}")
        linked_pool = address(f"{share_token} far")
        chain.v2_pool(hub_pool, HUB, share_token).mint(
            hub_pool, USERS[2], UNITS_PER_COIN
        ).sync(hub_pool, 6 * UNITS_PER_COIN, 2 * UNITS_PER_COIN)
        chain.v2_pool(linked_pool, share_token, FAR).mint(
            linked_pool, USERS[3], UNITS_PER_COIN
        ).sync(linked_pool, 5 * UNITS_PER_COIN, 1)


def _add_sync(chain: Chain, random: Random) -> None:
    chain.sync(
        random.choice([*V2_POOLS, address("rival"), address("v1 x")]),
        _random_amount(random),
        _random_amount(random),
    )


def _add_trade(chain: Chain, random: Random) -> None:
    event = random.choice(
        [
            "AddLiquidity",
            "AddLiquidity",
            "TokenPurchase",
            "EthPurchase",
            "RemoveLiquidity",
        ]
    )
    amounts = (
        _random_amount(random) if random.random() < 0.9 else 10**29 for _ in range(2)
    )
    chain.emit(random.choice([*V1_POOLS]), event, random.choice(USERS), *amounts)


def _add_share_transfer(chain: Chain, random: Random) -> None:
    pool = random.choice([*V1_POOLS, *V2_POOLS])
    holder = random.choice(HOLDERS)
    counterparty = random.choice(HOLDERS)
    amount = (
        _random_amount(random)
        if random.random() < 0.95
        else random.choice([10**29, 10**32])
    )
    sender, receiver = random.choice(
        [
            *[(ZERO_ADDRESS, holder)] * 4,
            (holder, counterparty),
            (holder, holder),
            (holder, ZERO_ADDRESS),
            (ZERO_ADDRESS, ZERO_ADDRESS),
        ]
    )
    chain.transfer(
        pool, sender, receiver, "0" * random.choice([0, 0, 40]) + str(amount)
    )
    if random.random() < 0.2:
        chain.transfer(pool, receiver, sender, amount)


def _add_stake_event(chain: Chain, random: Random) -> None:
    amount = random.randrange(4) * UNITS_PER_COIN
    contract_index = random.randrange(len(STAKING_CONTRACTS))
    staker = random.choice([*USERS[:3], ROUTER, STAKING_CONTRACTS[contract_index - 1]])
    if random.random() < 0.2:
        memo = random.choice(
            [
                (96, 0),
                (96, 3, 0xABCDEF << 232),
                (96, 33, 1),
                (2**200,),
                (97, 0, 0),
                (96, 2**31),
            ]
        )
        chain.emit(
            FRONT,
            random.choice(["FrontStaked", "FrontUnstaked"]),
            staker,
            amount,
            0,
            *memo,
        )
        return
    contract = random.choice(
        [
            *[STAKING_CONTRACTS[contract_index]] * 5,
            EXCLUDED_STAKING,
            address("unrelated farm"),
        ]
    )
    if random.random() < 0.5:
        chain.transfer(address("x y"), staker, contract, f"0{amount}").transfer(
            X, staker, contract, amount
        )
    chain.emit(
        contract, random.choice(["Staked", "Staked", "Withdrawn"]), staker, amount
    )


def _add_token_transfer(chain: Chain, random: Random) -> None:
    parties = [*USERS, ZERO_ADDRESS, ZERO_ADDRESS, ROUTER, address("hub x")]
    amount = (
        _random_amount(random)
        if random.random() < 0.8
        else random.choice([10**78 - 1, 10**52, 10**26])
    )
    token = random.choice([COLLECTIBLE, COLLECTIBLE, HUB, X, address("unlisted")])
    chain.transfer(token, random.choice(parties), random.choice(parties), amount)


def _add_call(chain: Chain, random: Random) -> None:
    parties = [
        *USERS,
        *STAKING_CONTRACTS,
        address(f"stranger {random.randrange(20)}"),
        ROUTER,
        None,
    ]
    chain.call(
        random.choice(parties),
        random.choice([*parties, *[ROUTER] * 9, address("x y")]),
        trace_type=random.choice(["call", "call", "call", "create"]),
        trace_address=random.choice([None, None, "0", ""]),
        call_type=random.choice([*["call"] * 5, "staticcall", None]),
        status=random.choice([1, 1, 1, 0, None]),
        value=random.choice([UNITS_PER_COIN, UNITS_PER_COIN, 0, None]),
    )


def _add_malformed_rows(chain: Chain) -> None:
    pool = address("hub x")
    word = "0x" + encode_word(7)
    truncated_data = word + encode_word(1)[:-1]
    for data in [
        None,
        "",
        "0x",
        word,
        truncated_data,
        truncated_data + "\n",
        word + "g" * 64,
        "1x" + encode_word(1) * 2,
    ]:
        chain.emit(pool, "Sync", 1, 1, data=data)
    topic0 = signature("Staked")
    for topics in [
        None,
        [],
        [None],
        [topic0],
        [topic0, None],
        [topic0, word[:-1]],
        [topic0, word, word],
        [topic0, ""],
    ]:
        chain.emit(STAKING_CONTRACTS[0], "Staked", USERS[0], 1, topics=topics)
    chain.emit(
        X, "Transfer", X, Y, 1, topics=[signature("Transfer"), f"{word} {word}", ""]
    )
    chain.emit(None, "Sync", 1, 1).emit(X, "Paused").emit(X, "Transfer", X, Y, 2**255)
    for value in [None, "", "1.5e+21", "-1", "+1", " 1", "12\n", "١٢", "1" * 79]:
        chain.transfer(pool, USERS[0], ROUTER, value)
    chain.transfer(pool, None, USERS[0], 1).transfer(
        COLLECTIBLE, USERS[0], None, 1
    ).mint(TRIMMED_POOL, USERS[1], 99)
