"""Operations KPIs for a franchise network, as PySpark jobs."""
