import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellforge.functions.text import word_tokens


def test_token_rules(spark):
    text = ("Don't stop! See https://x.org/a?b=1, @user_1 #tag_2 café naïve 😀 rock'n'roll "
            "'quoted' été x@y ## @ ")
    got = spark.createDataFrame([(text,)], "t string").select(word_tokens(F.col("t"))).first()[0]
    assert got == ["Don't", "stop", "See", "https://x.org/a?b=1,", "@user_1", "#tag_2", "café",
                   "naïve", "rock'n'roll", "quoted", "été", "x", "@y"]
