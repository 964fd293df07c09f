"""Study jobs: each public function takes ``(spark, root)`` - a session and a data set folder - and
returns a DataFrame. Lower-level functions of the same modules take DataFrames and can be reused on any
table with the same shape."""
