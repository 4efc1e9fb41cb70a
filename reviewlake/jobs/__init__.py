"""Runnable jobs: each takes a Spark session and the root folder of landed
responses and returns a DataFrame.  Jobs that write also take (or create)
an output folder under the session's shared folder."""
