"""appsift: app-marketplace capture data on Spark.

Captured Google Play and App Store responses in, typed app records, crawl
state, prices and exports out.  ``appsift.plans`` holds one job per query;
``appsift.operators`` the DataFrame operators they are built from;
``appsift.streaming`` the Structured Streaming jobs.
"""
