"""keyledger: Spark jobs over the write logs of a high-availability key-value store.

The store keeps job status, job graph and checkpoint pointers, checkpoint
counters, leader keys and sessions for a cluster of job managers.  This
package turns its raw logs into clean tables and answers questions about
them: current state, retained and expired versions, issued sequence numbers,
session leases, leadership history and fenced writes.  Every operator is a
plain function from DataFrames to a DataFrame built on Spark SQL, and the
streaming variants run on Structured Streaming.
"""

__version__ = "0.1.0"
