"""Small raw tables sampled from edge-case values, skewed so one hot key has a third of the rows.

All data is synthetic, including the tax IDs and the malformed JSON.
"""

import json
from collections.abc import Iterator
from datetime import timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from jazida.domain import EVENT_TYPES, ORDER_STATUSES
from tests.builders import utc_timestamp, day, write_table

_DAYS = [
    *(day("2026-08-10") + timedelta(days=n) for n in range(30)),
    *map(
        day,
        [
            "2025-12-31",
            "2026-01-01",
            "2026-02-28",
            "2026-05-31",
            "2026-06-01",
            "2026-06-30",
        ],
    ),
    *map(
        day,
        [
            "2026-03-03",
            "2026-04-01",
            "2026-07-01",
            "2026-07-31",
            "2026-10-01",
            None,
            None,
        ],
    ),
]
_CUTOFFS = [
    utc_timestamp(f"2026-{month_day}")
    for month_day in ("06-08", "08-01", "09-01", "09-03", "09-04", "09-05")
]
_TIME_OFFSETS = [
    timedelta(microseconds=-1),
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=-11.5),
]
_AMOUNTS = [
    None,
    0.0,
    -5.005,
    0.1 + 0.2,
    1.005,
    2.675,
    49.99,
    528.295,
    1e7,
    1e7 + 0.01,
    120.0,
]
_STATUSES = [
    *ORDER_STATUSES,
    "PAGO",
    "PAGO",
    " pago ",
    "Faturado",
    "\tPAGO",
    "",
    "OUTRO",
    None,
]
_CHANNELS = ["LOJA", "LOJA", "LOJA", "E-COMMERCE", "loja ", "", "DESCONHECIDO", None]
_NAMES = [
    "Maria Aparecida Souza",
    "maria  aparecida SOUZA ",
    "Maria Aparecida Sousa",
    "Maria Aparecda Sousa",
    "Maria Aparecida Santos",
    "José Antunes Ribeiro",
    "Jose\u0301 Antunes Ribeiro",
    "Jose Antunes Ribeiro \U0001f697",
    "Ana Lu",
    "",
    None,
]
_CPFS = [
    "529.982.247-25",
    "52998224725",
    " 52998224724",
    "00000000000",
    "7",
    "",
    "-",
    None,
]
_PRODUCT_WORDS = "filtro oleo ar bomba selado 10 mm Kit \U0001f527".split()
_CATEGORIES = [
    "ELETRONICOS",
    " eletronicos\t",
    "Som-Video",
    "som video",
    "a.b`c",
    "",
    None,
]
_TEST_STATUSES = [
    "pass",
    "Success",
    "warn",
    "FAIL",
    "error",
    "error",
    " fail",
    "skipped",
    None,
]
_SKUS = [
    "SKU-1",
    "SKU-002",
    "SEM-NUMERO",
    "X" + "9" * 21,
    "SKU-9223372036854775807",
    "SKU-7\n",
]
_OBJECTS = [
    *(
        f"{layer}.{domain}.t"
        for layer in ("bronze", "silver", "gold")
        for domain in "ab"
    ),
    *(
        "bronze.cliente.t",
        "silver.vendas.t",
        "gold.a.u",
        "Gold.a.t",
        "silver",
        "temp.a.t",
        None,
    ),
]
_MALFORMED_JSON = [
    None,
    "",
    "[]",
    "42",
    "null",
    "texto",
    '{"event_id": "e',
    "{} x",
    "{}]",
    "{},{}",
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate every raw table and write it to `data_dir`."""
    table_specs = {
        "pedidos_vendas": (_orders, True),
        "clientes_cadastro": (_customers, True),
        "pedidos_cdc": (_changes, True),
        "stg_dim_produto": (_products, False),
        "dim_produto": (_price_list, True),
        "fila_mensagens": (_messages, False),
        "commits_consumidor": (_commits, True),
        "resultados_testes": (_results, False),
        "regras_alerta": (_alert_rules, False),
        "arquivos_lake": (_files, False),
        "solicitacoes_titular": (_requests, False),
        "historico_acessos": (_accesses, True),
        "correcoes_titular": (_corrections, False),
        "lineitem": (_invoice_lines, True),
        "supplier": (_suppliers, False),
    }
    for name, (generate_rows, add_duplicates) in table_specs.items():
        random = Random(seed)
        rows = list(generate_rows(random))
        rows += rows[::7] if add_duplicates else []
        random.shuffle(rows)
        write_table(data_dir, name, rows)


def _skewed_int(random: Random, cardinality: int) -> int:
    return 0 if random.random() < 1 / 3 else random.randrange(cardinality)


def _random_timestamp(random: Random):
    return random.choice(_CUTOFFS) + random.choice(_TIME_OFFSETS)


def _sample_fields(random: Random, **field_choices) -> dict:
    return {name: random.choice(choices) for name, choices in field_choices.items()}


def _order_values(random: Random) -> dict:
    return _sample_fields(
        random,
        cliente_id=[*[f"C{_skewed_int(random, 50)}"] * 12, None],
        data_pedido=_DAYS,
        valor_total=_AMOUNTS,
        status=_STATUSES,
        vendedor_id=["V1", "", None],
        canal_venda=_CHANNELS,
    )


def _orders(random: Random) -> Iterator[dict]:
    versions = {
        (f"P{_skewed_int(random, 400)}", _random_timestamp(random)) for _ in range(900)
    }
    for pedido_id, extracted_at in sorted(versions):
        yield {
            "pedido_id": pedido_id,
            "extraido_em": extracted_at,
            **_order_values(random),
        }


def _customers(random: Random) -> Iterator[dict]:
    for i in range(45):
        attributes = {}
        for extract_date in ("2026-01-01", "2026-06-07", "2026-06-08", "2026-09-05"):
            if not attributes or random.random() < 0.3:
                attributes = _sample_fields(
                    random,
                    nome=_NAMES,
                    cpf=[*_CPFS, "12345678000195", *[f"{i // 2:09d}12"] * 9],
                    email=[
                        "sem email",
                        "",
                        None,
                        " A@b.c",
                        *[f"c{(i + 1) // 2}@b.c"] * 5,
                    ],
                    data_cadastro=_DAYS,
                )
            if random.random() < 0.85:
                yield {
                    "cliente_id": f"C{i}",
                    "data_extracao": day(extract_date),
                    **attributes,
                }


def _changes(random: Random) -> Iterator[dict]:
    amounts = [None, Decimal("120.00"), Decimal("2.68")]
    row_images = [
        _order_values(random) | _sample_fields(random, valor_total=amounts)
        for _ in range(3)
    ]
    for lsn in range(200):
        op = random.choice("cuud")
        committed_at = _random_timestamp(random)
        yield {
            "lsn": lsn * 3,
            "op": op,
            "pedido_id": f"P{_skewed_int(random, 90)}",
            "antes": None if op == "c" else random.choice([*row_images, {}, None]),
            "depois": None if op == "d" else random.choice([*row_images, {}, None]),
            "committed_at": committed_at,
            "received_at": committed_at
            + timedelta(seconds=random.choice([-1, 5, 900, 900.5])),
        }


def _products(random: Random) -> Iterator[dict]:
    for sku in [*_SKUS, *(f"P-{i}" for i in range(50))]:
        separator = random.choice([" ", "  ", "\t"])
        name = separator.join(random.sample(_PRODUCT_WORDS, random.randint(4, 6)))
        padded_name = f"\u00a0{name}\n"
        yield {"sku_produto": sku} | _sample_fields(
            random,
            nome_produto=[
                name,
                name,
                padded_name,
                "Filtro DE ar",
                "ar de filtro",
                " ",
                None,
            ],
            categoria=_CATEGORIES,
            fabricante=["Acme", " ", "\t", None],
            preco_unitario=[
                None,
                0.0,
                49.99,
                50.0,
                50.0,
                50.0,
                199.99,
                200.0,
                500.0,
                1234.5,
            ],
        )


def _price_list(random: Random) -> Iterator[dict]:
    for i in range(20):
        yield _sample_fields(
            random,
            id=[i, i, 1, None],
            produto_id=[f"S{i}", f"S{i}", "S1 ", "", None],
            descricao=[
                'com "aspas", vírgula',
                "duas\nlinhas",
                "a\r\nb",
                "\\",
                "#1",
                " ",
                "",
                None,
            ],
            categoria=[" filtros", "freios", "null", None],
            preco_atual=[Decimal("9.90"), Decimal("-0.01"), None],
        )


def _payload(random: Random) -> dict:
    statuses = ["PENDENTE", "PAGO", "ENVIADO", "ENTREGUE", "CANCELADO", "pago"]
    fields = _sample_fields(
        random,
        sku_produto=[*_SKUS[:3], "NOVO"],
        quantidade=[1, 7, 0],
        valor_total=[10, 2.675, 20.005],
        valor=[10, 2.675, 1e1],
        status=[*statuses[:2], *["APROVADO"] * 4],
        status_anterior=statuses,
        status_novo=statuses,
        metodo_pagamento=["PIX", ""],
        nome=_NAMES,
        email=["a@b.c", ""],
        cpf=_CPFS,
        ativo=[True, False],
        campos_alterados=[[], ["nome"], ["email", None, "cpf"]],
        preco_unitario=[1.005, 50],
        quantidade_nova=[-1, 0, 0, 3, 40],
        quantidade_anterior=[-2, 0, 9, None],
        nome_produto=[" Filtro ", "", None],
        categoria=_CATEGORIES,
        fabricante=["Acme", " ", None],
    )
    cardinalities = {"pedido_id": 40, "cliente_id": 15, "produto_id": 8}
    return _corrupt_fields(
        random,
        fields | {name: _skewed_int(random, n) for name, n in cardinalities.items()},
    )


def _corrupt_fields(random: Random, fields: dict) -> dict:
    """Randomly drop some fields and set others to null or a value of the wrong type."""
    corrupted = {
        name: value for name, value in fields.items() if random.random() > 0.02
    }
    for name, value in corrupted.items():
        if random.random() < 0.04:
            wrong_type_value = 7 if isinstance(value, str) else "7"
            corrupted[name] = random.choice([None, wrong_type_value, {"a": 1}])
    return corrupted


def _event(random: Random, index: int, topic: str) -> str:
    event_time = (
        utc_timestamp("2026-09-04")
        + timedelta(hours=12 * random.randrange(5))
        + random.choice(_TIME_OFFSETS)
    )
    naive_ts = event_time.replace(tzinfo=None).isoformat()
    aware_ts = event_time.astimezone(timezone(timedelta(hours=-3))).isoformat()
    fields = _sample_fields(
        random,
        event_type=[
            *EVENT_TYPES.get(topic, ()) * 6,
            "PEDIDO_CRIADO",
            "ESTOQUE_ATUALIZADO",
            "x",
        ],
        event_ts=[
            *[naive_ts, f"{naive_ts}Z", aware_ts] * 9,
            "2026-09-04",
            "2026-02-30T00:00:00Z",
            "ontem",
        ],
        source=["loja", ""],
        correlation_id=["c-1", None],
    )
    envelope = {"event_id": f"e{index}", "payload": _payload(random), **fields}
    event_json = json.dumps(_corrupt_fields(random, envelope))
    return (
        event_json.replace("_CRIADO", "\\u005fCRIADO") if index % 9 == 0 else event_json
    )


def _messages(random: Random) -> Iterator[dict]:
    next_offsets = {}
    for i in range(700):
        topic = random.choice(
            ["pedidos"] * 9 + ["produtos"] * 6 + ["clientes"] * 3 + ["outro"]
        )
        value = (
            random.choice(_MALFORMED_JSON) if i % 20 == 0 else _event(random, i, topic)
        )
        for _ in range(random.choice([1, 1, 1, 1, 2])):
            topic_partition = (topic, _skewed_int(random, 3))
            offset = next_offsets.get(topic_partition, 0) + random.choice(
                [0] * 8 + [1, 5_000]
            )
            next_offsets[topic_partition] = offset + 1
            yield {
                "topic": topic,
                "partition_id": topic_partition[1],
                "msg_offset": offset,
                "msg_key": random.choice(["7", "", None]),
                "msg_value": value,
                "msg_ts": _random_timestamp(random),
            }


def _commits(random: Random) -> Iterator[dict]:
    for i in range(30):
        yield {
            "committed_at": utc_timestamp("2026-09-05") + timedelta(seconds=i)
        } | _sample_fields(
            random,
            group_id=["bronze-ingestion", "painel"],
            topic=["pedidos", "produtos", "vazio"],
            partition_id=[0, 1, 9],
            committed_offset=[0, 3, 5_010, 20_020, 10**9],
        )


def _results(random: Random) -> Iterator[dict]:
    unique_ids = [
        "test.p.saldo",
        "test.p.saldo.1f",
        "model.p.datas",
        "test.q.datas",
        "saldo",
        "test.p.",
    ]
    for run_id in range(40):
        run_at = _random_timestamp(random)
        for unique_id in sorted({unique_ids[0], *random.sample(unique_ids, 3)}):
            yield {
                "run_id": run_id,
                "run_at": run_at,
                "unique_id": unique_id,
            } | _sample_fields(
                random,
                status=_TEST_STATUSES,
                message=["\n 3 linhas \t", "", None],
            )


def _alert_rules(_: Random) -> Iterator[dict]:
    for position, test_name in enumerate(
        ["saldo", "datas", "saldo", "Saldo", "", "falta", None]
    ):
        sources = None if test_name else ["pedidos_vendas", "sem_arquivos", None]
        rule = {"posicao": position, "alert_name": f"a{position}"}
        yield rule | {"test_name": test_name, "sources": sources}


def _files(random: Random) -> Iterator[dict]:
    now = utc_timestamp("2026-09-06")
    ages = [timedelta(days=days) for days in (-1, 1, 2, 7, 30, 90, 730, 1825)]
    for i in range(120):
        column_names = random.sample(
            ["cliente_id", "status", "nome", "Nome"], random.randint(0, 4)
        )
        column_types = ["string"] * 4 + ["int"]
        columns = [
            {"nome": name, "tipo": random.choice(column_types)} for name in column_names
        ]
        yield _sample_fields(
            random,
            caminho=[f"{prefix}f{i}" for prefix in ("", "a/", "a/b/", f"u{i}/")],
            camada=["bronze", "bronze", "silver", "gold", "temp"],
            tabela=["pedidos_vendas", "pedidos_vendas", "clientes_cadastro", f"t{i}"],
            size_bytes=[0, 10, 2**27 - 1, 2**27],
            modified_at=[now - age + random.choice(_TIME_OFFSETS[:2]) for age in ages],
            replaced_at=[
                None,
                None,
                now - random.choice(ages) + random.choice(_TIME_OFFSETS[:2]),
            ],
            colunas=[columns, columns, columns, None],
        )


def _requests(random: Random) -> Iterator[dict]:
    request_types = [
        "ACESSO",
        "PORTABILIDADE",
        "ANONIMIZACAO",
        "ELIMINACAO",
        "REVOGACAO",
        "acesso",
        None,
    ]
    for request_id in range(60):
        received_date = random.choice(
            [*map(day, ["2026-07-31", "2026-08-20", "2026-08-21"])]
        )
        completion_dates = [
            received_date + timedelta(days=days) for days in (-1, 15, 16)
        ]
        yield {
            "solicitacao_id": request_id,
            "recebida_em": received_date,
        } | _sample_fields(
            random,
            cliente_id=[*[f"C{_skewed_int(random, 55)}"] * 5, None],
            tipo=request_types,
            concluida_em=[*completion_dates, None, None, None, None],
        )
    for request_id in range(60, 80):
        yield {"solicitacao_id": request_id, "tipo": "CORRECAO"} | _sample_fields(
            random,
            cliente_id=[*[f"C{random.randrange(20, 32)}"] * 9, "C0", None],
            recebida_em=_DAYS[:2],
        )


def _corrections(random: Random) -> Iterator[dict]:
    for i in range(90):
        yield {
            "correcao_id": i,
            "solicitacao_id": random.randrange(55, 83),
        } | _sample_fields(
            random,
            campo=[
                *["nome", "cpf", "email"] * 3,
                "Nome",
                " cpf",
                "data_cadastro",
                None,
            ],
            valor_novo=[f"novo {i}", f" {i} ", "", None],
        )


def _accesses(random: Random) -> Iterator[dict]:
    roles = [
        "ADMIN",
        "INGEST",
        "ML",
        "BI_READER",
        "DOMAIN_VENDAS_READER",
        "DOMAIN__READER",
        None,
    ]
    for query_id in range(70):
        yield {
            "query_id": query_id,
            "executed_at": _random_timestamp(random),
            "usuario": "ana",
        } | _sample_fields(
            random,
            papel=roles,
            objetos_lidos=[
                None,
                [],
                *(random.choices(_OBJECTS, k=size) for size in (1, 2, 3)),
            ],
            objeto_escrito=[random.choice(_OBJECTS), None, None, None],
            bytes_lidos=[0, 1_000, None],
        )


def _invoice_lines(random: Random) -> Iterator[dict]:
    special_values = [None, float("nan"), float("inf"), float("-inf")]
    for _ in range(60):
        yield _sample_fields(
            random,
            l_partkey=[1, 1, 2, 3, None],
            l_suppkey=[*[_skewed_int(random, 9)] * 9, None],
            l_quantity=[*special_values, -1.0, *[1.0, 5.0] * 5],
            l_extendedprice=[*special_values, *[100.0, 19.9] * 4],
            l_discount=[*special_values, *[0.1] * 4],
            l_tax=[*special_values, *[0.08] * 4],
            l_returnflag=["R", "r", "N", None],
            l_shipdate=[None, _random_timestamp(random).replace(tzinfo=None)],
        )


def _suppliers(random: Random) -> Iterator[dict]:
    for supplier_key in (*range(7), 99):
        yield {"s_suppkey": supplier_key} | _sample_fields(
            random, s_name=["Acme", "", None]
        )
