import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from sensorlake.feeds import AIR, EARTH, WATER
from sensorlake.sources.logger_csv import read_logger_csv

FEEDS = (AIR, EARTH, WATER)


def _key(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _kept(data_dir, f):
    df = pq.read_table(f"{data_dir}/{f.name}_csv.parquet").to_pandas()
    first = df.groupby("source_file")["line_no"].transform("min")
    return df, df[df.line_no != first]


def test_logger_files_with_quotes_and_other_column_orders(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as a, open(f"{scratch}/b.csv", "w") as b:
        a.write('Time,Station,pH,DO,Temperature,Salinity,Logger_Note\n01/05/2024 00:00:00, W1 ,7,1,2,3,"said ""no"", then\nleft"\n')
        b.write('Station,Salinity,Temperature,DO,pH,Time\nW2,3,2,1,7,01/05/2024 00:00:15\n')
    rows = read_logger_csv(spark, scratch, WATER).collect()
    assert sorted((r.Time, r.Station, r.pH, r.DO, r.Temperature, r.Salinity) for r in rows) == [
        ("01/05/2024 00:00:00", " W1 ", "7", "1", "2", "3"), ("01/05/2024 00:00:15", "W2", "7", "1", "2", "3")]
