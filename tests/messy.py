"""Generate help-desk tables with dirty data. All names, addresses and comments are synthetic.

Values are sampled from short lists, so nulls, ties, boundary values, unknown IDs and unparseable text
often occur together. Keys are skewed: one agent, one customer and one ticket each account for about a
third of the referencing rows.
"""

from __future__ import annotations

import random
from math import nan

from tests.helpers import Record

# Synthetic timestamps that are deliberately malformed.
UNPARSEABLE_TIMESTAMPS = [
    "",
    "n/a",
    "2024-02-30T10:00:00",
    "0000-00-00 00:00:00",
    "17/03/2024 09:15",
    "2024",
]
TIMES = [
    "2023-01-01T00:00:00",
    "2023-01-02T00:00:00Z",
    "2023-12-31T23:30:00-05:00",
    "2024-01-01T04:30:00",
    "2024-01-01T01:00:00+05:30",
    "2024-01-01 06:30:00",
    "2024-01-01T06:30:00.000001",
    "2024-01-01T04:30:18",
    "2024-02-29T23:59:59.999999",
    "2024-03-01T08:00:00.5",
    "2024-03-10T02:30:00",
    "2024-12-30T12:00:00",
    "2025-12-31T23:59:59",
    "2026-02-01T00:00:00",
]
DATES = [
    "2022-06-01",
    "2023-01-02",
    "2024-01-01",
    "2024-02-29",
    "2024-03-10",
    "2026-02-01",
]
BAD_DATES = [None, "", "unknown", "2024-02-30"]

TEAMS = [
    "billing",
    "technical",
    "general",
    "escalations",
    "Technical",
    "general ",
    None,
]
CATEGORIES = [
    "billing",
    "bug",
    "account",
    "performance",
    "integration",
    "Bug",
    "None",
    None,
]
PRIORITIES = ["low", "normal", "urgent", "urgent", "High", "", None]
STATUSES = [
    "open",
    "pending",
    "solved",
    "solved",
    "closed",
    "closed",
    "Solved",
    "on_hold",
    None,
]
CHANNELS = ["email", "chat", "phone", "api", "ｗｅｂ", "🙂", None]
FLAGS = [True, False, False, None]
SCORES = [1.0, 1.2, 2.4, 2.5, 2.6, 3.4, 3.5, 3.6, 5.0, nan, None]
HOURS = [0.0, 0.285, 1.005, 2.0, 2.675, 3.0, 12.0, 72.01, -0.125, nan, None]
PROBABILITIES = [
    0.0,
    0.0001,
    0.25,
    0.2501,
    0.5,
    0.5001,
    0.75,
    0.9,
    1.0,
    1.5,
    -0.1,
    nan,
    None,
]
BODIES = [
    "I was charged twice for the invoice",
    "I WAS CHARGED   TWICE for the invoice",
    "The app crashes; the app crashes again!",
    "Grüße, das Café lädt nicht\nbitte prüfen",
    "ошибка входа 登录失败 ١٢٣ 𝐀𝐁 ｆｕｌｌ",
    "error_42 at x.y 🙂🙂 a b c",
    "the and of",
    "WARN slow query " * 400 + "finalword",
    "",
    "  \t",
    None,
]
STOP_WORDS = ["the", "and", "of", "was", "for", "at", "again"]


def tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate records for all nine landing tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> str | None:
        return (
            choice(TIMES)
            if rng.random() < 0.8
            else choice([*UNPARSEABLE_TIMESTAMPS, None])
        )

    def random_date() -> str | None:
        return choice(DATES) if rng.random() < 0.8 else choice(BAD_DATES)

    def random_foreign_key(
        prefix: str, num_keys: int, nullable: bool = True
    ) -> str | None:
        if rng.random() < 0.33:
            return f"{prefix}0"
        invalid_keys = [
            f"{prefix}0 ",
            f"{prefix.upper()}1",
            "",
            *([None] if nullable else []),
        ]
        return (
            choice(invalid_keys)
            if rng.random() < 0.15
            else f"{prefix}{rng.randrange(num_keys)}"
        )

    def random_ticket_fields() -> Record:
        return {
            "customer_id": random_foreign_key("c", 45),
            "agent_id": random_foreign_key("a", 16),
            "subject": choice(["Help", "", None, "x" * 3000]),
            "category": choice(CATEGORIES),
            "priority": choice(PRIORITIES),
            "status": choice(STATUSES),
            "channel": choice(CHANNELS),
            "created_at": random_timestamp(),
            "first_response_at": random_timestamp(),
            "resolved_at": random_timestamp(),
            "is_escalated": choice([*FLAGS, False, False]),
            "csat_score": choice(SCORES),
            "satisfaction_rating": choice(["good", "bad", None]),
        }

    def add_duplicates_and_shuffle(rows: list[Record]) -> list[Record]:
        rows = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * 10]
        return rng.sample(rows, len(rows))

    agents = [
        {
            "agent_id": f"a{n}",
            "first_name": choice(["Sam", " Sam ", "明", None]),
            "last_name": choice(["Doe", "O'Neil", ""]),
            "email": choice(["sam@example.com", None]),
            "team": choice(TEAMS),
            "level": choice(
                ["junior", "junior", "mid", "senior", "senior", "lead", None]
            ),
            "hire_date": random_date(),
            "is_active": choice(FLAGS),
            "created_at": random_timestamp(),
        }
        for n in range(16)
    ]
    team_history = [
        {
            "history_id": f"h{n}",
            "agent_id": random_foreign_key("a", 14, nullable=False),
            "team": choice(TEAMS),
            "effective_from": random_date(),
            "effective_to": choice([random_date(), random_date(), None]),
            "is_current": choice([True, *FLAGS]),
        }
        for n in range(90)
    ]
    customers = [
        {
            "customer_id": f"c{n}",
            "company_name": choice(["Example Ltd", "", None]),
            "contact_name": choice(["Kim Roe", None]),
            "email": choice(["kim@example.com", None]),
            "plan": choice(["free", "pro", "enterprise", "Pro", None]),
            "country": choice(["NA", "DE", None]),
            "created_at": random_timestamp(),
            "mrr": 900.0 if n == 0 else choice([0.0, 500.0, 500.01, 900.0, nan, None]),
        }
        for n in range(50)
    ]
    tickets = [
        {
            "ticket_id": f"t{n}",
            **random_ticket_fields(),
            "first_response_hours": choice(HOURS),
            "resolution_hours": choice(HOURS),
            "sla_target_hours": choice(
                [2.0, 8.0, 24.0, 48.0, 0.0, 0.4, 2.5, nan, None]
            ),
            "sla_breached": choice(FLAGS),
        }
        for n in range(400)
    ]
    comments = [
        {
            "comment_id": f"m{n}",
            "ticket_id": random_foreign_key("t", 220),
            "author_type": choice(["customer"] * 5 + ["agent", "Customer", None]),
            "body": choice(BODIES),
            "created_at": random_timestamp(),
        }
        for n in range(900)
    ]
    scores = [
        {
            "ticket_id": f"t{n}",
            "predicted_category": choice([*CATEGORIES[1:], "feature_request"]),
            "category_confidence": choice(PROBABILITIES),
            "escalation_probability": choice(PROBABILITIES),
            "scored_at": 1_767_225_600_000_001,
        }
        for n in range(50, 420)
    ]
    ticket_updates = [
        {
            "update_id": n,
            "ticket_id": f"t{choice([0, rng.randrange(60), rng.randrange(380, 440)])}",
            "updated_at": 1_767_225_600_000_000 + rng.randrange(4),
            **({"op": "delete"} if n % 4 == 0 else random_ticket_fields()),
            **({} if n % 4 == 0 else {"op": choice(["upsert", "upsert", "DELETE"])}),
        }
        for n in range(300)
    ]
    team_changes = [
        {
            "change_id": n,
            "agent_id": random_foreign_key("a", 8, nullable=False),
            "team": choice(TEAMS),
            "effective_from": random_date(),
            "recorded_at": 1_767_225_600_000_000 - n,
        }
        for n in range(1, 50)
    ]
    return {
        "agents": agents,
        "agent_team_history": team_history,
        "customers": customers,
        "tickets": tickets,
        "ticket_comments": add_duplicates_and_shuffle(comments),
        "model_scores": scores,
        "ticket_updates": add_duplicates_and_shuffle(ticket_updates),
        "team_changes": add_duplicates_and_shuffle(team_changes),
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
