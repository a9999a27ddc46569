"""agentlens: Spark DataFrame jobs for analysing the event logs of LLM agents.

The log holds one row per agent event (user messages, model requests and
responses, tool starts and completions, agent starts and completions) with
JSON payloads.  The package turns it into session and turn summaries, cost
and latency reports, tool and routing statistics, transcripts and traces.

Layout:

* ``agentlens.sources``   - reading and storing the log and the price list
* ``agentlens.functions`` - Column helpers: JSON extraction, time, scope
* ``agentlens.operators`` - derived tables (DataFrame in, DataFrame out)
* ``agentlens.plans``     - reports and jobs built on the derived tables
* ``agentlens.streaming`` - the same summaries kept current from a stream
"""

__version__ = "0.1.0"
