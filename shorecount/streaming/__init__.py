"""Jobs that keep a stored table current while responses or flood layers are still arriving.

A row counts exactly once however late or often it comes, so no watermark could ever bound what
must be remembered. That memory therefore lies in a stored table rather than in streaming state.
Each batch is merged into it, and the results of the groups that it touches are computed anew.
Both steps can be repeated without harm, so order, batching and restarts change nothing.
The tables are bucketed by those groups, so a batch reads and writes only the buckets it touches.
"""
