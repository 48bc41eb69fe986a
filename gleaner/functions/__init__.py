"""Column expressions shared by the operators: JSON truthiness, HTTP status
predicates, URL parts, time buckets, file naming and outcome rules."""

from gleaner.functions.json import (
    json_text,
    is_json_object,
    is_json_array,
    is_json_number,
    truthy,
    truthy_text,
    variant_at,
)
from gleaner.functions.http import (
    is_http_failure,
    host_of,
    status_class,
    utc_day,
    utc_hour,
)
from gleaner.functions.naming import (
    DEFAULT_FILE_NAME,
    file_name_expr,
    dest_path_expr,
    unsafe_name_expr,
    access_url_expr,
)
from gleaner.functions.states import (
    PAGE_STATES,
    HITS_USED_STATES,
    OUTCOMES,
    FATAL_OUTCOMES,
    page_state_expr,
    ending_expr,
    outcome_expr,
    is_fatal_expr,
    metadata_state_expr,
)

__all__ = [name for name in dir() if not name.startswith("_")]
