"""A small two-file ledger of one company, invented for the tests.

The first export is semicolon separated; the second uses commas, another
column order, a blank entry type and a lower-case side.  Expected results are
worked out by hand from the accounting rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

HEADER_A = ["Data", "Conta", "Conta reduz.", "Descrição", "Documento", "Tipo", "Ação", "Valor",
            "Descrição"]
ROWS_A = [
    ["01/01/2022", "2.1.2.01.001", "101", "Saldo inicial", "", "2 - Abertura", "C", "500,00", "Aço Forte"],
    ["20/03/2022", "2.1.2.01.001", "101", "Compra", "000123", "1 - Normal", "C", "1000,00", "Aço Forte"],
    ["10/03/2022", "2.1.2.01.001", "101", "Adiantamento", "123", "1 - Normal", "D", "400,00", "Aço Forte Ltda"],
    ["05/05/2022", "2.1.2.01.002", "102", "Compra", "200", "1 - Normal", "C", "300,00", "Brita Sul"],
    ["06/06/2022", "2.1.2.01.002", "102", "Pagamento", "201", "0 - Manual", "D", "300,00", "Brita Sul"],
    ["07/07/2024", "1.1.1.01.001", "900", "Caixa", "1", "1 - Normal", "D", "999,99", "Caixa"],
    ["31/02/2022", "2.1.2.01.001", "101", "Data inválida", "777", "1 - Normal", "C", "77,00", "Aço Forte"],
]
HEADER_B = ["Conta", "Data", "Conta reduz.", "Descrição", "Documento", "Tipo", "Ação", "Valor",
            "Descrição"]
ROWS_B = [
    ["2.1.2.01.001", "01/01/2023", "101", "Saldo inicial", "", "2 - Abertura", "C", "1100,00", "Aço Forte"],
    ["2.1.2.01.001", "15/01/2023", "101", "Pagamento", "123", "1 - Normal", "D", "500,00", "Aço Forte"],
    ["2.1.2.01.003", "2/2/2023", "103", "Compra", "NF-9", "1 - Normal", "C", "1234,56", "Cimento – Real"],
    ["2.1.2.01.003", "03/03/2023", "103", "Estorno", "NF-9", "", "c", "34,56", "Cimento – Real"],
    ["2.1.2.01.003", "04/04/2023", "103", "Resíduo", "300", "1 - Normal", "C", "0,009", "Cimento – Real"],
    ["2.1.2.01.003", "05/05/2023", "103", "Centavo", "301", "1 - Normal", "C", "0,01", "Cimento – Real"],
]
PATH_A = "/exports/Alfa - 2022.csv"
PATH_B = "/exports/sub/Alfa - 2023.CSV"
LOADED = dt.datetime(2024, 1, 10, 12, 0, 0)

STAGED_NAMES = {"Data": "date_raw", "Conta": "account", "Conta reduz.": "account_key",
                "Documento": "document", "Tipo": "entry_type", "Ação": "side", "Valor": "amount"}
STAGED_SCHEMA = ("source_file string, line_no int, loaded_at timestamp, date_raw string, "
                 "account string, account_key string, description string, document string, "
                 "entry_type string, side string, amount string, supplier string")


def staged_rows():
    out = []
    for path, header, rows in ((PATH_A, HEADER_A, ROWS_A), (PATH_B, HEADER_B, ROWS_B)):
        for i, row in enumerate(rows):
            rec = {"description": row[header.index("Descrição")], "supplier": row[-1]}
            for name, col in STAGED_NAMES.items():
                v = row[header.index(name)]
                rec[col] = v if v != "" else None
            out.append((path, i + 2, LOADED, rec["date_raw"], rec["account"], rec["account_key"],
                        rec["description"], rec["document"], rec["entry_type"], rec["side"],
                        rec["amount"], rec["supplier"]))
    return out


def D(x):
    return Decimal(x).quantize(Decimal("0.0001"))


# Expected composition: interval -> {(account_key, document): (supplier, date_raw, balance)}.
ALL = {
    ("101", "0"): ("Aço Forte", "01/01/2022", D("500")),
    ("101", "123"): ("Aço Forte", "20/03/2022", D("100")),
    ("103", "NF-9"): ("Cimento – Real", "2/2/2023", D("1200")),
    ("103", "301"): ("Cimento – Real", "05/05/2023", D("0.01")),
}
LATEST = {
    ("101", "0"): ("Aço Forte", "01/01/2023", D("1100")),
    ("101", "123"): ("Aço Forte", "15/01/2023", D("-500")),
    ("103", "NF-9"): ("Cimento – Real", "2/2/2023", D("1200")),
    ("103", "301"): ("Cimento – Real", "05/05/2023", D("0.01")),
}
LAST3 = {k: v for k, v in ALL.items() if k != ("101", "0")}
EXPECTED = {"Todos os anos": ALL, "Ano atual": LATEST, "2 últimos anos": ALL,
            "3 últimos anos": LAST3}
TOTALS = {"Todos os anos": (D("1800.019"), "1.800,02"), "Ano atual": (D("1800.019"), "1.800,02"),
          "2 últimos anos": (D("1800.019"), "1.800,02"),
          "3 últimos anos": (D("1300.019"), "1.300,02")}
