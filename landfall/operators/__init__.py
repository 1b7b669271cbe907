"""DataFrame transforms of the landing library.

``parse`` (payloads to rows), ``schema`` and ``sample_inference`` (table
schemas from record samples), ``stamp`` (processing-date and event-time
partition columns), ``streams`` (combining streams), ``specs`` (validation of
a table of job configurations), ``deliveries`` (measurements over delivery
records) and ``landed`` (quality of a landed dataset).
"""
