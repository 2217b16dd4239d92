"""Updates stored facts from streams. Each micro-batch is a run, and the facts store all state.

There is no watermark, so late-arriving rows are never dropped.
"""
