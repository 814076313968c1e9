"""Named jobs. Each public job takes ``(spark, table_dir)``, reads the tables it needs from
``table_dir`` and returns a DataFrame; none collects data to the driver."""
