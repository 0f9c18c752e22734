"""DataFrame transformations. They never create a SparkSession or change its configuration."""
