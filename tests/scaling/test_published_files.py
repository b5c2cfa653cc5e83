"""Parquet compression and encoding of datasets and their published copies."""

import pyarrow.parquet as pq

from marketpanel.operators.returns import with_returns
from marketpanel.storage.zones import Zone
from tests.support import list_parquet_files, make_dataframe, history


def test_dataset_and_copy_use_zstd_without_dictionary_encoding_returns(
    spark, zone, tmp_path
):
    zone["returns"].write(
        with_returns(make_dataframe(spark, history("A", [1.0, 2.0] * 10)))
    )
    copy = Zone(spark, str(tmp_path / "lake"))["returns"]
    copy.copy_from(zone["returns"])
    for dataset in (zone["returns"], copy):
        (file,) = list_parquet_files(dataset.path)
        chunks = (
            pq.read_metadata(f"{dataset.path}/{file}").row_group(0).to_dict()["columns"]
        )
        assert {chunk["compression"] for chunk in chunks} == {"ZSTD"}
        dictionary_encoded = {
            chunk["path_in_schema"] for chunk in chunks if chunk["has_dictionary_page"]
        }
        assert "close" in dictionary_encoded and "return_1" not in dictionary_encoded
