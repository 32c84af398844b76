"""Wave specifications, topic tables, reports and end-to-end jobs.

* ``waves``    what differs between survey waves, as data
* ``topics``   topic tables derived from loaded responses
* ``reports``  frequency tables of one topic, and multi-page packs
* ``jobs``     wave saves, staging and the script's wide table
* ``catalog``  ready-made queries over a folder of survey tables
* ``oracles``  DuckDB statements of what the queries return (``sql/``)
"""
