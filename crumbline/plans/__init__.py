"""Jobs of ``(spark, source_dir)``: read the sources, run one report or layer, return a DataFrame."""
