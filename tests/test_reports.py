"""Exported report files, and suppliers told apart by name."""

import tempfile

from pyspark.sql import functions as F

from ledgerspark.functions import fold_accents
from ledgerspark.operators import analysis, prepare


def test_supplier_keys_join_spellings_and_keep_firms_apart(spark):
    groups = [["Cimenteira Araçá EIRELI", "CIMENTEIRA  ARACA Eireli "], ["Cimenteira Araçá S.A.", "Cimenteira Araçá S/A", "cimenteira araca SA"],
              ["Bandeirante Ltda", "Bandeirante Ltda.", "Bandeirante Limitada"], ["Bandeirante & Filhos", "Bandeirante e Filhos"], ["Bandeirante"]]
    frame = spark.createDataFrame([(i, name) for i, names in enumerate(groups) for name in names], "firm int, name string")
    keys = frame.select("firm", analysis.supplier_name_key(fold_accents(F.col("name"))).alias("key")).distinct().collect()
    assert len(keys) == len({r.firm for r in keys}) == len({r.key for r in keys}) == len(groups)
