"""Entity definitions for the CDC source tables: clients, companies and payments."""

from dataclasses import replace

from changefold.entity import Entity, Field, KeyJoin

# Topic names, output labels and JSON field names are part of the contract between producers and consumers.
CLIENTS = Entity(
    topic="clients",
    fields=(
        Field("clientId", "bigint"),
        Field("name", "string"),
        Field("surname", "string"),
        Field("patronymic", "string", required=False),
        Field("sex", "string"),
    ),
    key=("client_id",),
    label="Client",
    table="client_topic",
)
COMPANIES = Entity(
    topic="companies",
    fields=(
        Field("clientId", "bigint"),
        Field("companyId", "bigint"),
        Field("companyName", "string"),
    ),
    key=("client_id",),
    label="Companies",
    table="company_topic",
)
PAYMENTS = Entity(
    topic="payments",
    fields=(
        Field("clientId", "bigint"),
        Field("amount", "int"),
        Field("tmMs", "bigint"),
    ),
    key=("client_id",),
    label="Payments",
    table="payment_topic",
)
ENTITIES = (CLIENTS, COMPANIES, PAYMENTS)

# PAYMENTS is keyed by client, so each payment overwrites the previous one. This keyless variant keeps them all.
LEDGER = replace(PAYMENTS, key=())

PORTFOLIO = KeyJoin(
    "Portfolio",
    ENTITIES,
    ("name", "surname", "company_id", "company_name", "amount", "tm_ms"),
)
CLIENT_COMPANY = KeyJoin.of("ClientCompany", CLIENTS, COMPANIES)
