WITH
-- The terms that the jobs' statements share. An image is one struct with the columns of all entities.
records AS (
    SELECT 'clients' AS topic, * FROM client_topic
    UNION ALL BY NAME SELECT 'companies' AS topic, * FROM company_topic
    UNION ALL BY NAME SELECT 'payments' AS topic, * FROM payment_topic
),
dated_records AS (
    SELECT *, CAST(floor(epoch_us(logged_at) / 1000) AS BIGINT) AS logged_ms,
           CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS log_date
    FROM records
),
image_fields(topic, member, kind, required) AS (
    VALUES ('clients', 'clientId', 'BIGINT', true), ('clients', 'name', 'TEXT', true),
           ('clients', 'surname', 'TEXT', true), ('clients', 'patronymic', 'TEXT', false),
           ('clients', 'sex', 'TEXT', true),
           ('companies', 'clientId', 'BIGINT', true), ('companies', 'companyId', 'BIGINT', true),
           ('companies', 'companyName', 'TEXT', true),
           ('payments', 'clientId', 'BIGINT', true), ('payments', 'amount', 'INT', true),
           ('payments', 'tmMs', 'BIGINT', true)
),
-- DuckDB's JSON reader also takes trailing commas, NaN, Infinity and repeated names.
parsable AS MATERIALIZED (
    SELECT topic, seq, doc
    FROM (SELECT topic, seq, try(decode(msg_value)) AS doc FROM records)
    WHERE json_valid(doc)
      AND NOT regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
),
well_formed AS MATERIALIZED (
    SELECT * FROM parsable
    ANTI JOIN (
        SELECT topic, seq FROM parsable, json_tree(doc) AS node
        GROUP BY topic, seq, node.parent, node.key HAVING count(*) > 1
    ) USING (topic, seq)
),
cells AS (
    SELECT *, CASE
        WHEN kind = 'TEXT' THEN CASE WHEN found = 'VARCHAR' THEN spelled END
        WHEN kind = 'INT' AND try_cast(number AS INTEGER) IS NULL THEN NULL
        WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND number = trunc(number)
          OR found = 'VARCHAR' AND regexp_full_match(spelled, '-?[0-9]+') THEN try_cast(number AS BIGINT)::VARCHAR
        END AS cell
    FROM (
        SELECT topic, seq, side, member, kind, required,
               json_type(doc, '$.' || side || '.' || member) AS found,
               regexp_replace(doc, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g')
                   ->> ('$.' || side || '.' || member) AS spelled,
               try_cast(spelled AS DECIMAL(38, 18)) AS number
        FROM (SELECT *, unnest(['before', 'after']) AS side FROM well_formed) JOIN image_fields USING (topic)
        WHERE json_type(doc, '$.' || side) <> 'NULL'
    )
),
images AS (
    SELECT topic, seq, side, faulty,
           {client_id: named['clientId']::BIGINT, name: named['name'], surname: named['surname'],
            patronymic: named['patronymic'], sex: named['sex'],
            company_id: named['companyId']::BIGINT, company_name: named['companyName'],
            amount: named['amount']::INTEGER, tm_ms: named['tmMs']::BIGINT} AS image
    FROM (
        SELECT topic, seq, side, map_from_entries(list((member, cell))) AS named,
               bool_or(cell IS NULL AND (required OR coalesce(found, 'NULL') <> 'NULL')) AS faulty
        FROM cells GROUP BY ALL
    )
),
decoded AS MATERIALIZED (
    SELECT r.*, doc, doc ->> '$.op' AS op, b.image AS before, a.image AS after,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN json_type(doc, '$.op') IS DISTINCT FROM 'VARCHAR' THEN 'bad_op'
                WHEN b.faulty OR a.faulty THEN 'bad_image' END AS reason
    FROM dated_records r
    LEFT JOIN well_formed USING (topic, seq)
    LEFT JOIN (FROM images WHERE side = 'before') b USING (topic, seq)
    LEFT JOIN (FROM images WHERE side = 'after') a USING (topic, seq)
),
envelopes AS (SELECT * FROM decoded WHERE reason IS NULL),
changes AS (
    SELECT *, CASE WHEN op = 'd' THEN coalesce(before, after) ELSE coalesce(after, before) END AS image,
           coalesce(op = 'u' AND before.client_id <> after.client_id, false) AS rekey
    FROM envelopes WHERE op IN ('c', 'r', 'u', 'd') AND coalesce(before, after) IS NOT NULL
),
-- A touch leaves its client with the row in `held`, or with none.
touches AS (
    SELECT *, image.client_id AS client_id, CASE WHEN op <> 'd' THEN image END AS held FROM changes
    UNION ALL SELECT *, before.client_id, NULL FROM changes WHERE rekey
),
last_touches AS (
    SELECT * FROM touches QUALIFY row_number() OVER (PARTITION BY topic, client_id ORDER BY seq DESC) = 1
),
current_clients AS (SELECT seq, held.* FROM last_touches WHERE topic = 'clients' AND held IS NOT NULL),
current_companies AS (SELECT seq, held.* FROM last_touches WHERE topic = 'companies' AND held IS NOT NULL),
current_payments AS (SELECT seq, held.* FROM last_touches WHERE topic = 'payments' AND held IS NOT NULL),
-- The touches of the state job and of the table job, which both prefer the before image.
state_touches AS (
    SELECT topic, seq, op, coalesce(before, after) AS held, coalesce(before, after).client_id AS client_id
    FROM envelopes WHERE coalesce(before, after) IS NOT NULL
),
table_touches AS (
    SELECT * REPLACE (CASE WHEN op <> 'd' THEN held END AS held) FROM state_touches WHERE op IN ('c', 'u', 'd')
),
dump_touches AS (
    SELECT topic, NULL::BIGINT AS seq, client_id,
           struct_pack(client_id, name, surname, patronymic, sex, company_id, company_name, amount, tm_ms) AS held
    FROM (
        SELECT 'clients' AS topic, * FROM client_dump
        UNION ALL BY NAME SELECT 'companies' AS topic, * FROM company_dump
        UNION ALL BY NAME SELECT 'payments' AS topic, * FROM payment_dump
                          QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY tm_ms DESC, amount DESC) = 1
    )
),
runs AS NOT MATERIALIZED (
    SELECT 'cold' AS run, topic, seq, client_id, held FROM touches
    UNION ALL SELECT 'warm', topic, seq, client_id, held FROM touches
    UNION ALL SELECT 'warm', topic, seq, client_id, held FROM dump_touches
    UNION ALL SELECT 'table', topic, seq, client_id, held FROM table_touches
    UNION ALL SELECT 'state', topic, seq, client_id, held FROM state_touches
),
-- What the client holds in each table right after each touch of a run.
moments AS NOT MATERIALIZED (
    SELECT *, CASE WHEN client IS NOT NULL AND company IS NOT NULL AND payment IS NOT NULL THEN
                  {client_id: client_id, name: client.name, surname: client.surname, company_id: company.company_id,
                   company_name: company.company_name, amount: payment.amount, tm_ms: payment.tm_ms} END AS portfolio
    FROM (
        SELECT *,
               (last_value(CASE WHEN topic = 'clients' THEN [held] END IGNORE NULLS) OVER arrival)[1] AS client,
               (last_value(CASE WHEN topic = 'companies' THEN [held] END IGNORE NULLS) OVER arrival)[1] AS company,
               (last_value(CASE WHEN topic = 'payments' THEN [held] END IGNORE NULLS) OVER arrival)[1] AS payment
        FROM runs WINDOW arrival AS (PARTITION BY run, client_id ORDER BY seq NULLS FIRST, topic)
    )
),
portfolio_changes AS NOT MATERIALIZED (
    SELECT run, seq, topic,
           CASE WHEN earlier IS NULL THEN '+I' WHEN portfolio IS NULL THEN '-D' ELSE '+U' END AS row_kind,
           unnest(coalesce(portfolio, earlier))
    FROM (
        SELECT *, lag(portfolio) OVER (PARTITION BY run, client_id ORDER BY seq NULLS FIRST, topic) AS earlier
        FROM moments
    )
    WHERE portfolio IS DISTINCT FROM earlier AND seq IS NOT NULL
),
signed_rows AS (
    SELECT topic, seq, 0 AS step_no, '+I' AS row_kind, 1 AS weight, after.*
    FROM envelopes WHERE op IN ('c', 'r') AND after IS NOT NULL
    UNION ALL SELECT topic, seq, 0, '-D', -1, before.* FROM envelopes WHERE op = 'd' AND before IS NOT NULL
    UNION ALL SELECT topic, seq, 0, '-U', -1, before.* FROM envelopes
              WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
    UNION ALL SELECT topic, seq, 1, '+U', 1, after.* FROM envelopes
              WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
),
declared_companies AS (
    SELECT client_id, company_id, company_name FROM signed_rows WHERE topic = 'companies'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY seq DESC, step_no DESC) = 1 AND weight = 1
),
ledger AS (
    SELECT client_id, amount, tm_ms, sum(weight)::BIGINT AS copies
    FROM signed_rows WHERE topic = 'payments' GROUP BY ALL HAVING sum(weight) > 0
),
standing_payments AS (SELECT client_id, amount, tm_ms FROM (SELECT *, unnest(range(copies)) FROM ledger)),
first_deliveries AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY topic, partition_no, log_offset ORDER BY seq) = 1
),
positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
)
