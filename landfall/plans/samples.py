"""Record samples of the catalog query-log stream, as a job owner would submit them."""

# Full query-log record with host as an array of host names.
QUERY_LOG_SAMPLE = (
    '{"authorization":"","breadcrumb":"","environmentName":"","host":["a"],'
    '"documentversion":0,"skuid":0,"styleid":0,"requestUriQuery":"","requestUriStem":"",'
    '"timeStamp":"","traceContext":"","userId":""}'
)

# The same record with host as plain text, the flat shape CSV input and output need.
FLAT_QUERY_LOG_SAMPLE = QUERY_LOG_SAMPLE.replace('"host":["a"]', '"host":""')

# The record after its producers began to send a position and tags.
WIDER_QUERY_LOG_SAMPLE = QUERY_LOG_SAMPLE[:-1] + ',"geo":{"cc":"","lat":0.5},"tags":["a"]}'

# A narrow sample keeping only a few fields, one of which no payload carries.
NARROW_SAMPLE = '{"userId":"","skuid":0,"authorization":"","missing_field":""}'

# A one-field sample.
AUTHORIZATION_SAMPLE = '{"authorization":""}'
