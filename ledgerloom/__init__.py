"""ledgerloom: reporting, ETL, cleansing and de-duplication jobs for a retail warehouse on Spark."""
