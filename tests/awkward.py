"""Edge-case data for a small organisation: key collisions, ties, cycles and missing values.

All data is synthetic, including the deliberately malformed payloads.
"""

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from cupel.sources.raw import USER_FIELDS
from tests.builders import at, raw_row, page, raw_ticket, user

# Use few timestamps so that record versions tie. Two fall on and just after the initial load time.
FETCH_TIMESTAMPS = [
    "2025-03-09T02:30",
    "2025-04-20",
    "2025-05-01T07:00",
    "2025-05-01T07:00:00.000001",
    "2025-06-10",
    "2025-06-28T19:00",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"id": 3}]',
    '{"id": 3',
    '{"id": 3} x',
    "{'id': 3}",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "Alpha",
    " Alpha ",
    "alpha",
    "Béta ",
    'a,"b"\\\r\nc\t',
    "🙂" * 51,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "raw_users": [_random_user(rng) for _ in range(150)],
        "raw_tickets": _random_tickets(rng),
        "ticket_pages": _random_ticket_pages(rng),
        "directory_pages": _random_directory_pages(rng),
        "raw_desk_users": _random_accounts(rng, "account_id"),
        "raw_deal_owners": _random_accounts(rng, "hubspot_owner_id"),
        "raw_issue_users": _random_accounts(rng, "account_id"),
        "desk_groups": [
            {"group_id": gid, "group_name": f"Team {gid}"} for gid in ("1", "2", "03")
        ],
        "erp_employees": [_random_erp_row(rng) for _ in range(60)] * 2,
        "raw_deals": [_random_deal(rng) for _ in range(90)],
        "raw_issues": [_random_issue(rng) for _ in range(90)],
        "raw_contacts": [_random_contact(rng) for _ in range(60)],
    }


def _email(rng: Random) -> str | None:
    address = f"pé{rng.randrange(70)}@corp.example"
    return rng.choice([address] * 5 + [address.upper(), f" {address} ", "", None])


def _random_account_id(rng: Random) -> str | None:
    return rng.choice([None, "", "0", "0", *(str(rng.randrange(45)) for _ in range(6))])


def _time(rng: Random) -> str | None:
    base_ts = at("2025-06-30T07:00") - timedelta(hours=rng.randrange(-4, 250) * 12)
    jittered = base_ts + timedelta(minutes=rng.choice([3, 9, 33]))
    valid = [
        f"{base_ts.isoformat()}Z",
        f"{jittered.isoformat()}+02:00",
        f"{jittered.isoformat()}.250Z",
    ]
    edge_case = rng.choice(
        [None, "", "2025-02-30T00:00:00Z", "30/06/2025 07:00", "2025-03-09T02:30:00"]
    )
    return rng.choice([*valid * 3, edge_case])


def _random_user(rng: Random) -> dict:
    user_num = rng.randrange(50)
    manager_num = rng.choice(
        [user_num // 3] * 6 + [user_num, user_num + 1, rng.randrange(60)]
    )
    fields = {
        name: rng.choice(EDGE_CASE_TEXTS)
        for name in "givenName surname jobTitle department employeeId mobilePhone".split()
    }
    login = rng.choice(
        [f"u{user_num}@corp.example"] * 20 + [None, "x#EXT#@corp.example", " "]
    )
    return user(
        rng.choice(["u{}", "u{}", " u{} "]).format(user_num),
        rng.choice(FETCH_TIMESTAMPS),
        mail=_email(rng),
        userPrincipalName=login,
        userType=rng.choice(["Member"] * 12 + ["Guest", "guest", None]),
        accountEnabled=rng.choice([True, False, None]),
        businessPhones=rng.choice([None, [], [None, "1"], [" "], [" 1 ", "2"]]),
        identities=rng.choice([None, [], [None], [{"issuer": 'a"b'}]]),
        manager=rng.choice(
            [json.dumps({"id": f"u{manager_num} "})] * 12 + [None, "{}", '{"id": "u1"']
        ),
        **fields,
    )


def _random_ticket_payload(rng: Random) -> dict:
    ticket_id = rng.choice([1, rng.randrange(150), rng.randrange(150)])
    fields = {
        "id": rng.choice([ticket_id] * 12 + [str(ticket_id), f"INC-{ticket_id}", None]),
        "status": rng.choice([2, 3, 4, 5] * 3 + ["4", 6, None, 2.5]),
        "priority": rng.choice([1, 2, 3, 4, 9, "high", 2**31]),
        "source": rng.choice([1, 10, 4, ""]),
        "requester_id": rng.choice([0, 0, rng.randrange(45), rng.randrange(45), None]),
        "responder_id": rng.choice([rng.randrange(45), rng.randrange(45), None]),
        "group_id": rng.choice([1, 1, 2, 3, 10, None, "n/a"]),
        "department_id": rng.choice([2**40, 2**63]),
        "is_escalated": rng.choice([True, False, "true", "yes", 1]),
        "spam": rng.choice([True, False]),
        "custom_fields": {"id": 1, "status": 2},
        **{
            name: rng.choice(EDGE_CASE_TEXTS)
            for name in ("subject", "description", "type", "category")
        },
        **{
            name: _time(rng)
            for name in ("created_at", "updated_at", "due_by", "fr_due_by")
        },
    }
    return {key: value for key, value in fields.items() if rng.random() > 0.02}


def _random_tickets(rng: Random) -> list[dict]:
    payloads = [json.dumps(_random_ticket_payload(rng)) for _ in range(450)]
    return [
        raw_ticket(payload, rng.choice(FETCH_TIMESTAMPS))
        for payload in payloads + MALFORMED_PAYLOADS
    ]


def _random_ticket_pages(rng: Random) -> list[dict]:
    pages = []
    for page_id in range(12):
        day = 7 + page_id // 4 * 7
        tickets = [
            _random_ticket_payload(rng)
            | {"updated_at": f"2025-07-{rng.randint(1, day):02d}T07:00:00Z"}
            for _ in range(5)
        ]
        elements = [
            *tickets,
            _random_ticket_payload(rng),
            None,
            7,
            json.dumps(tickets[0]),
            {},
        ]
        pages.append(
            page(page_id, {"tickets": rng.sample(elements, 8)}, f"2025-07-{day:02d}")
        )
    bad_bodies = [
        *MALFORMED_PAYLOADS,
        {"tickets": "none"},
        {"tickets": {"id": 1}},
        {"tickets": []},
    ]
    return (
        pages + pages[:3] + [page(100 + i, body) for i, body in enumerate(bad_bodies)]
    )


def _random_directory_record(rng: Random, stream: str) -> dict | None:
    if stream == "users":
        record = {
            name: value
            for name, value in _random_user(rng).items()
            if name in USER_FIELDS
        }
        record["manager"] = rng.choice([{"id": " u1"}, {"id": "u2"}, {}, "u2", None])
        mistyped = {"postalCode": 123, "accountEnabled": "true", "businessPhones": "1"}
    else:
        record = {
            "id": f"g{rng.randrange(9)}",
            "mailEnabled": True,
            "groupTypes": ["a", None],
            "onPremisesProvisioningErrors": [{"z": 1, "a": None}, "text", 2],
            "serviceProvisioningErrors": [
                {"@odata.type": "#error", "isResolved": False},
                None,
            ],
        }
        mistyped = {"mailEnabled": "yes", "groupTypes": "a", "displayName": 5}
    return rng.choice([record] * 4 + [record | mistyped, record | {"id": None}, None])


def _random_directory_pages(rng: Random) -> list[dict]:
    """Generate three syncs per stream. In the last, one users page fails and is not retried."""
    pages = []
    for stream in ("users", "groups"):
        for sync_date in ("2025-07-07", "2025-07-14", "2025-07-21"):
            for token, next_token in ((None, "a&$top=5"), ("a", "b"), ("b", "")):
                body = {
                    "@odata.nextLink": f"https://directory.example/?$skiptoken={next_token}",
                    "value": [_random_directory_record(rng, stream) for _ in range(5)],
                }
                skip_retry = (stream, sync_date, token) == ("users", "2025-07-21", "a")
                attempts = [json.dumps(body)[:-9]] * (token == "a") + [body] * (
                    not skip_retry
                )
                for response_body in attempts:
                    request_metadata = {"stream_name": stream, "skip_token": token}
                    pages.append(
                        page(len(pages), response_body, sync_date, **request_metadata)
                    )
    return pages + pages[:4]


def _random_accounts(rng: Random, id_column: str) -> list[dict]:
    return [
        raw_row(
            rng.choice(FETCH_TIMESTAMPS),
            email=_email(rng),
            **{id_column: str(rng.randrange(40))},
        )
        for _ in range(50)
    ]


def _random_erp_row(rng: Random) -> dict:
    return {
        "erp_employee_id": rng.choice(["E{}", " E{}"]).format(rng.randrange(40)),
        "email": _email(rng),
        "hire_date": rng.choice([None, date(2020, 1, 1), date(2021, 1, 1)]),
        **{
            name: rng.choice(EDGE_CASE_TEXTS)
            for name in ("job_title", "department", "phone")
        },
    }


def _random_deal(rng: Random) -> dict:
    return raw_row(
        rng.choice(FETCH_TIMESTAMPS),
        deal_id=f"d{rng.randrange(50)}",
        deal_name=rng.choice(EDGE_CASE_TEXTS),
        amount=rng.choice([None, Decimal("-0.01"), Decimal("9999999999999999.99")]),
        stage=rng.choice([None, "lead", "closed_won", "closed_lost", "Closed_Won"]),
        close_date=rng.choice([None, date(2025, 1, 31), date(2025, 2, 1)]),
        hubspot_owner_id=_random_account_id(rng),
    )


def _random_issue(rng: Random) -> dict:
    return raw_row(
        rng.choice(FETCH_TIMESTAMPS),
        issue_id=f"i{rng.randrange(50)}",
        status_name=rng.choice([None, "To Do", "Done", "done"]),
        **{
            role: _random_account_id(rng)
            for role in ("assignee", "reporter", "creator")
        },
    )


def _random_contact(rng: Random) -> dict:
    contact = {
        "Id": rng.choice(
            [None, *(rng.choice("cC") + str(rng.randrange(12)) for _ in range(9))]
        ),
        "Email": _email(rng),
        "FirstName": rng.choice(EDGE_CASE_TEXTS),
        "CreatedDate": "2025-05-17T22:14:47.000+0000",
        "LastModifiedDate": _time(rng),
    }
    return raw_row(
        rng.choice(FETCH_TIMESTAMPS),
        _airbyte_loaded_at=rng.choice([None, *map(at, FETCH_TIMESTAMPS)]),
        _airbyte_data=rng.choice([json.dumps(contact)] * 40 + MALFORMED_PAYLOADS),
    )
