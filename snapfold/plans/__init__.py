"""Jobs and reports over the consumer change-data tables.

Every public function here whose parameters are ``(spark, data_dir)`` is a
complete job: it reads the tables it needs from ``data_dir`` (a folder of
``<table>.parquet`` datasets), runs, and returns its result as a DataFrame.
Jobs that write (run folders, catalog tables) write below the session's
shared folder (see ``snapfold.settings``) and return what they wrote, read
back.
"""
