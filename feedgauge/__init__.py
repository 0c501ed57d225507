"""Product analytics and online experiments over feed and messenger events, built on PySpark."""
