"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL.

Each public function is named after a job, takes `load(table_name)` and yields the expected rows.
JSON columns are returned parsed because their exact serialization is unspecified. This module is
independent of the library under test.
"""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from itertools import count
from operator import itemgetter

LIMIT = 100_000
KINDS = {bool: "boolean", int: "long", float: "double", str: "string", list: "list"}
NOTHING = object()


def _parse_json(text, expected_type):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return _filter_by_type(
            json.loads(text or "", parse_constant=reject_constant), expected_type
        )
    except ValueError:
        return None


def _filter_by_type(value, *types):
    return value if type(value) in types else None


def _get_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _length_or_none(values):
    return None if values is None else len(values)


def _flatten_fields(value, keys=()):
    if not isinstance(value, dict):
        return [(keys, value)]
    return [
        field
        for key, child in value.items()
        for field in _flatten_fields(child, (*keys, key))
    ]


def _flatten_document(document):
    return [(".".join(keys), value) for keys, value in _flatten_fields(document)]


def _load_documents(load):
    parsed = (
        (row["entry_id"], _parse_json(row["doc"], dict)) for row in load("raw_entries")
    )
    return [
        (entry_id, document) for entry_id, document in parsed if document is not None
    ]


def _load_flattened_rows(load):
    flattened = (
        (entry_id, _flatten_document(document))
        for entry_id, document in _load_documents(load)
    )
    return [
        (entry_id, dict(row))
        for entry_id, row in flattened
        if len(dict(row)) == len(row)
    ]


def _resolve_common_type(type_names):
    if len(type_names) <= 1:
        return min(type_names, default="null")
    return "double" if type_names == {"long", "double"} else "string"


def _load_runs(load):
    runs = defaultdict(dict)
    for row in sorted(load("json_batches"), key=lambda row: row["page"]):
        runs[row["request_id"]][row["page"]] = _parse_json(row["content"], list)
    return runs


def _concat_pages(pages):
    return [element for elements in pages.values() for element in elements or []]


def _load_requests(load):
    return dict(
        sorted({row["request_id"]: row for row in load("export_requests")}.items())
    )


def _strip_quotes(text):
    return text.strip().strip("'").strip('"')


def _parse_query(text):
    return _parse_json(_strip_quotes(text or "").replace("'", '"'), dict)


def _matches_any_pattern(patterns, paths):
    regexes = [re.escape(pattern).replace(r"\*", ".*") for pattern in patterns]
    return any(re.fullmatch(regex, path) for regex in regexes for path in paths)


def in_scope(entry, scope, user):
    public = entry["published"] is True
    owned = entry["owner_id"] == user
    shared = owned or user in (entry["shared_with"] or [])
    scope_matches = {"public": public, "user": owned, "shared": shared}
    return (
        scope_matches | {"visible": public or shared, "staging": shared and not public}
    )[scope]


def _collect_path_values(value, keys):
    if isinstance(value, list):
        return [
            item for element in value for item in _collect_path_values(element, keys)
        ]
    if value is None:
        return []
    return (
        _collect_path_values(_get_path(value, keys[0]), keys[1:]) if keys else [value]
    )


def matches_query(entry, query):
    """Return whether an entry matches the query, which must be valid."""
    return all(
        _matches_condition(entry, key, condition) for key, condition in query.items()
    )


def _matches_condition(entry, key, condition):
    if key == "not":
        return not matches_query(entry, condition)
    if key in ("and", "or"):
        return (all if key == "and" else any)(
            matches_query(entry, subquery) for subquery in condition
        )
    field_values = _collect_path_values(entry, key.split("."))
    if not isinstance(condition, dict):
        return condition in field_values
    if "any" in condition or "none" in condition:
        return any(
            value in field_values
            for value in condition.get("any", condition.get("none"))
        ) == ("any" in condition)
    if "all" in condition:
        return all(value in field_values for value in condition["all"])
    if condition.keys() <= {"gt", "gte", "lt", "lte"}:
        return any(
            all(_satisfies_bound(value, *bound) for bound in condition.items())
            for value in field_values
        )
    return any(matches_query(element, condition) for element in field_values)


def _satisfies_bound(value, name, bound):
    bound = datetime.fromisoformat(bound) if isinstance(value, datetime) else bound
    if value == bound:
        return name in ("gte", "lte")
    return (value > bound) == (name in ("gt", "gte"))


def _compute_saved_search_matches(load):
    """Yield each search ID with its sorted matching entry IDs, or None for known-invalid searches."""
    entries = load("entries")
    for search in load("saved_searches"):
        query = _parse_query(search["query"])
        if query is None or re.search('colour|"yes"|: {}', search["query"]):
            yield search["search_id"], None
            continue
        scoped = (
            entry
            for entry in entries
            if in_scope(entry, search["owner"], search["user_id"])
        )
        yield search["search_id"], sorted(
            entry["entry_id"] for entry in scoped if matches_query(entry, query)
        )


def saved_search_matches(load):
    for search_id, entry_ids in _compute_saved_search_matches(load):
        yield from ((search_id, entry_id) for entry_id in entry_ids or [])


def export_saved_searches(load):
    for search_id, matches in _compute_saved_search_matches(load):
        status = "failed" if matches is None else "exported"
        n_matches = len(matches or [])
        exported_ids = (matches or [])[:LIMIT]
        id_range = min(exported_ids, default=None), max(exported_ids, default=None)
        yield search_id, status, len(
            exported_ids
        ), n_matches, n_matches > LIMIT, *id_range


def find_stale_searches(load):
    before = {entry["entry_id"]: entry for entry in load("entries")}
    after = dict(before)
    for change in sorted(
        load("entry_changes"), key=itemgetter("changed_at", "change_id")
    ):
        entry_id = change["entry_id"]
        after.pop(entry_id, None)
        if change["entry"] and not change["deleted"]:
            after[entry_id] = change["entry"] | {"entry_id": entry_id}

    def load_after_changes(name):
        return list(after.values()) if name == "entries" else load(name)

    known_paths = {
        path
        for entry in (*before.values(), *after.values())
        for path in _get_leaf_paths(entry)
    }
    matches = zip(
        load("saved_searches"),
        _compute_saved_search_matches(load),
        _compute_saved_search_matches(load_after_changes),
    )
    for search, (search_id, old_ids), (_, new_ids) in matches:
        old_ids, new_ids = set(old_ids or []), set(new_ids or [])
        paths = [
            ".".join(keys) for keys in known_paths if _is_field_selected(keys, search)
        ]
        changed_ids = [
            entry_id
            for entry_id in old_ids & new_ids
            if before[entry_id] != after[entry_id]
            and _select_paths(before[entry_id], paths)
            != _select_paths(after[entry_id], paths)
        ]
        if changed_ids or old_ids != new_ids:
            yield search_id, len(new_ids - old_ids), len(old_ids - new_ids), len(
                changed_ids
            )


def _get_leaf_paths(value, keys=()):
    if isinstance(value, list):
        return [path for element in value for path in _get_leaf_paths(element, keys)]
    if isinstance(value, dict):
        return [
            path
            for key, child in value.items()
            for path in _get_leaf_paths(child, (*keys, key))
        ]
    return [] if value is None else [keys]


def _is_field_selected(keys, search):
    paths = [".".join(keys[: end + 1]) for end in range(len(keys))]
    include, exclude = (
        map(_strip_quotes, search[f"required_{mode}"])
        for mode in ("include", "exclude")
    )
    return _matches_any_pattern(
        list(include) or ["*"], paths
    ) and not _matches_any_pattern(exclude, paths)


def _select_paths(value, paths, prefix=""):
    if isinstance(value, list):
        return [_select_paths(element, paths, prefix) for element in value]
    if not isinstance(value, dict):
        return value
    selected_keys = [
        key
        for key in value
        if any(f"{path}.".startswith(f"{prefix}{key}.") for path in paths)
    ]
    return {
        key: _select_paths(value[key], paths, f"{prefix}{key}.")
        for key in selected_keys
    }


def include_fields(load):
    paths = """data.results.value data.steps.inputs.substance entry_id entry_name
        results.material.elements results.material.formula results.material.space_group
        results.method.method_name results.method.status results.properties.band_gap
        results.properties.spectrum results.properties.total_energy results_version""".split()
    for entry in load("entries"):
        max_value = max(
            _collect_path_values(entry, ["data", "results", "value"]), default=None
        )
        summary = (
            entry["data"] is not None,
            _length_or_none(_get_path(entry, "data.results")),
            max_value,
        )
        yield entry["entry_id"], ",".join(paths), *summary, _select_paths(entry, paths)


def exclude_fields(load):
    paths = """created_at data.description data.results.quantity data.results.unit
        data.results.value data.steps.activity data.steps.duration data.steps.inputs.substance
        entry_id entry_name entry_refs entry_type published results.material.elements
        results.material.formula results.material.space_group results.method.status
        results_version shared_with tags""".split()
    for entry in load("entries"):
        not_null_flags = (
            entry["results"] is not None,
            _get_path(entry, "results.method") is not None,
        )
        summary = _get_path(entry, "results.method.status"), _length_or_none(
            _get_path(entry, "data.steps")
        )
        yield entry["entry_id"], ",".join(
            paths
        ), *not_null_flags, *summary, _select_paths(entry, paths)


def nested_to_json(load):
    paths = "tags results.method results.properties.spectrum data.results data.steps".split()
    for entry in load("entries"):
        tags, method, _, readings, _ = nested_values = [
            _get_path(entry, path) for path in paths
        ]
        summary = (
            tags[0] if tags else None,
            _length_or_none(method),
            _length_or_none(readings),
        )
        yield entry["entry_id"], entry["entry_name"], *nested_values, *summary


def export_json(load):
    for entry in load("entries"):
        if in_scope(entry, "shared", "u3"):
            (entry["data"] or {}).pop("steps", None)
            not_null_flags = entry["results"] is not None, entry["data"] is not None
            leaf_values = _get_path(
                entry, "results.properties.total_energy"
            ), _get_path(entry, "data.description")
            metadata = entry["entry_id"], entry["entry_name"], entry["created_at"]
            yield *metadata, *not_null_flags, *leaf_values, entry


def export_by_entry_type(load):
    entries_by_type = defaultdict(list)
    for entry in load("entries"):
        if entry["published"]:
            entries_by_type[entry["entry_type"]].append(entry)
    for entry_type, entries in entries_by_type.items():
        non_null_columns = {
            name
            for entry in entries
            for name, value in _flatten_document(entry)
            if value is not None
        }
        entry_ids = [entry["entry_id"] for entry in entries]
        yield entry_type, len(entry_ids), ",".join(sorted(non_null_columns)), min(
            entry_ids
        ), max(entry_ids)


def scan_raw_entries(load):
    expected_types = {
        "entry_type": [str],
        "published": [bool],
        "tags": [list],
        "results.material.formula": [str],
        "results.properties.band_gap": [int, float],
    }
    for row in load("raw_entries"):
        document = _parse_json(row["doc"], dict)
        status = "malformed" if document is None else "ok"
        field_values = []
        for path, types in expected_types.items():
            value = _get_path(document, path)
            items = [
                item for item in _filter_by_type(value, list) or [] if item is not None
            ]
            type_matches = type(value) in types and all(
                type(item) is str for item in items
            )
            status = status if type_matches or value is None else "type_mismatch"
            field_values.append(
                None if not type_matches else len(value) if path == "tags" else value
            )
        yield row["entry_id"], status, *field_values


def match_raw_entries(load):
    def ensure_list(value):
        return value if isinstance(value, list) else [value]

    for entry_id, document in _load_documents(load):
        matches_tag = "reviewed" in ensure_list(document.get("tags"))
        band_gaps = ensure_list(_get_path(document, "results.properties.band_gap"))
        matches_band_gap = any(
            type(gap) in (int, float) and 1 <= gap < 3 for gap in band_gaps
        )
        if document.get("published") is True and (matches_tag or matches_band_gap):
            yield entry_id, matches_tag, matches_band_gap


def tabulate_raw_entries(load):
    for entry_id, document in _load_documents(load):
        for name, value in _flatten_document(document):
            if value is not None:
                text = (
                    json.dumps(value)
                    if type(value) is bool
                    else _filter_by_type(value, str)
                )
                number = _filter_by_type(value, int, float)
                n_elements = _length_or_none(_filter_by_type(value, list))
                number = None if number is None else float(number)
                yield entry_id, name, KINDS[type(value)], text, number, n_elements


def _project_fields(value, search, kept, keys=()):
    if isinstance(value, dict) and (value or not keys):
        fields = {
            key: _project_fields(child, search, kept, (*keys, key))
            for key, child in value.items()
        }
        return {
            key: child for key, child in fields.items() if child is not NOTHING
        } or NOTHING
    if isinstance(value, list) and value:
        elements = [_project_fields(element, search, kept, keys) for element in value]
        return [element for element in elements if element is not NOTHING] or NOTHING
    if keys[0] == "entry_id" or _is_field_selected(keys, search):
        kept.append(".".join(keys))
        return value
    return NOTHING


def project_raw_entries(load):
    search = {
        "required_include": ["results*", "data.results*", "*.rate"],
        "required_exclude": ["results.method.method_name", "data.results.flag"],
    }
    for entry_id, document in _load_documents(load):
        selected_paths = []
        projected = _project_fields(document, search, selected_paths)
        yield entry_id, len(selected_paths), ",".join(sorted(set(selected_paths))), (
            projected if selected_paths else {}
        )


def _to_text(value):
    return (
        value
        if value is None or type(value) is str
        else json.dumps(value, separators=",:")
    )


def _parse_band_gap(row):
    text = _to_text(row.get("results.properties.band_gap"))
    is_number = (
        _parse_json(text, int) is not None or _parse_json(text, float) is not None
    )
    return float(text) if is_number and text == text.strip() else None


def export_raw_request(load):
    search = {
        "required_include": ["results*", "data.results*"],
        "required_exclude": ["results.method.method_name"],
    }
    rows = []
    for entry_id, document in sorted(_load_documents(load), key=itemgetter(0)):
        ownership = {name: document.get(name) for name in ("published", "owner_id")}
        ownership["shared_with"] = _filter_by_type(document.get("shared_with"), list)
        if in_scope(ownership, "visible", "u3") and matches_query(
            document, {"data.results.flag": "ok"}
        ):
            cells = _flatten_document(
                _project_fields(document | {"entry_id": entry_id}, search, [])
            )
            rows += [dict(cells)] * (len(dict(cells)) == len(cells))
    for run_no, exported_rows in enumerate([rows, rows, rows, rows[:100]], 1):
        for row in exported_rows:
            non_null_columns = ",".join(
                sorted(name for name, value in row.items() if value is not None)
            )
            field_values = _to_text(
                row.get("results.material.formula")
            ), _parse_band_gap(row)
            counts = len(exported_rows), len(rows), len(rows) > len(exported_rows)
            n_results = _length_or_none(_filter_by_type(row.get("data.results"), list))
            yield run_no, row[
                "entry_id"
            ], non_null_columns, *field_values, n_results, *counts


def publish_merged_pages(load):
    rows = [
        row | {"entry_id": entry_id}
        for entry_id, row in sorted(_load_flattened_rows(load), key=itemgetter(0))
    ]
    n_columns = len(set().union(*rows))
    for row_no, row in enumerate(rows, 1):
        text_values = map(_to_text, map(row.get, ["published", "data.furnace.serial"]))
        n_cells = sum(value is not None for value in row.values())
        yield row["entry_id"], row_no, *text_values, _parse_band_gap(
            row
        ), n_cells, n_columns, len(rows)


def column_name_collisions(load):
    def normalize_name(keys):
        return re.sub("[A-Z]", lambda match: match[0].lower(), ".".join(keys))

    n_docs, n_colliding_docs = Counter(), Counter()
    for _, document in _load_documents(load):
        doc_paths = [keys for keys, _ in _flatten_fields(document)]
        n_docs.update(doc_paths)
        n_colliding_docs.update(
            a
            for a in doc_paths
            if any(a != b and normalize_name(a) == normalize_name(b) for b in doc_paths)
        )
    n_paths_by_name = Counter(map(normalize_name, n_docs))
    for keys in n_docs:
        if n_paths_by_name[normalize_name(keys)] > 1:
            json_pointer = "".join(
                "/" + key.replace("~", "~0").replace("/", "~1") for key in keys
            )
            yield json_pointer, normalize_name(keys), n_docs[keys], n_colliding_docs[
                keys
            ]


def export_raw_entries(load):
    rows = [row for _, row in _load_flattened_rows(load)]
    for name in {name for row in rows for name in row}:
        non_null_values = [row[name] for row in rows if row.get(name) is not None]
        yield name, _resolve_common_type(
            {KINDS[type(value)] for value in non_null_values}
        ), len(non_null_values), len(rows)


def write_raw_csv(load):
    rows = [
        row | {"entry_id": entry_id} for entry_id, row in _load_flattened_rows(load)
    ]
    header = {name for row in rows for name in row}
    for row in rows:
        cells = {
            name: value if type(value) is str else json.dumps(value)
            for name, value in row.items()
            if value is not None
        }
        field_values = map(cells.get, ["entry_id", "published", "data.description"])
        yield *field_values, len(cells), len(header)


def merge_batches_to_csv(load):
    for row in load("parquet_batches_a") + load("parquet_batches_b"):
        for name in ("lot", "grid"):
            if type(row[name]) in (int, list):
                row[name] = json.dumps(row[name], separators=(",", ":"))
        readings = row["readings"] and [
            reading and {"unit": None} | reading for reading in row["readings"]
        ]
        columns = (
            "entry_id page entry_type formula description temperature lot grid".split()
        )
        yield *map(row.get, columns), _length_or_none(readings), readings


def read_json_batches(load):
    for request_id, pages in _load_runs(load).items():
        for page, elements in pages.items():
            for position, element in enumerate(elements or [], 1):
                paths = ["entry_id", "entry_type", "data.description"]
                text_values = (
                    _filter_by_type(_get_path(element, path), str) for path in paths
                )
                yield request_id, page, position, *text_values, _length_or_none(
                    _filter_by_type(element, dict)
                )


def merge_json_batches(load):
    for request_id, pages in _load_runs(load).items():
        if None not in pages.values():
            for position, element in enumerate(_concat_pages(pages), 1):
                paths = ["entry_id", "results.material.formula"]
                yield request_id, position, *(
                    _filter_by_type(_get_path(element, path), str) for path in paths
                ), element


def zip_run_bundles(load):
    requests = _load_requests(load)
    for request_id, pages in _load_runs(load).items():
        should_zip = (
            request_id in requests
            and _get_path(requests[request_id], "output_settings.zip_output")
            is not False
        )
        if should_zip and None not in pages.values():
            for member in ("data.json", "metadata.json"):
                yield request_id, member, len(_concat_pages(pages)), requests[
                    request_id
                ]["user_id"]


def _load_page_log(load):
    page_log = defaultdict(dict)
    for row in sorted(load("page_results"), key=itemgetter("page")):
        page_log[row["request_id"]][row["page"]] = row
    return page_log


def _assign_unique_name(request, base_name, used_names):
    extension = (
        "" if _get_path(request, "output_settings.zip_output") is False else ".zip"
    )
    candidates = (base_name + (f"({n})" if n else "") + extension for n in count())
    name = next(
        name for name in candidates if (request["upload_id"], name) not in used_names
    )
    used_names.add((request["upload_id"], name))
    return name


def publish_merged_runs(load):
    requests = _load_requests(load)
    page_log = _load_page_log(load)
    used_names = {
        (row["upload_id"], row["path"].split("/")[0]) for row in load("upload_files")
    }
    for request_id, files in sorted(_load_runs(load).items()):
        if (upload_id := _get_path(requests.get(request_id), "upload_id")) is None:
            continue
        pages = list(page_log[request_id].values())
        n_exported = sum(page["num_entries_exported"] for page in pages)
        batches = [
            files.get(page["page"])
            for page in pages
            if page["num_entries_exported"] > 0
        ]
        if (
            list(page_log[request_id]) == list(range(1, max(len(pages), 1) + 1))
            and (
                pages[-1]["pagination_next_page_after_value"] is None
                or n_exported >= LIMIT
            )
            and None not in batches
        ):
            start_time = pages[0]["search_start_time"]
            n_available = pages[0]["num_entries_available"]
            name = _assign_unique_name(
                requests[request_id],
                "export_entries_" + start_time.replace(":", "-"),
                used_names,
            )
            counts = (
                sum(map(len, batches)),
                n_exported,
                n_available,
                n_available > n_exported >= LIMIT,
            )
            yield request_id, upload_id, name, False, *counts, start_time, pages[-1][
                "search_end_time"
            ]
        else:
            name = _assign_unique_name(
                requests[request_id], "export_entries_error", used_names
            )
            yield request_id, upload_id, name, True, None, 0, 0, False, "", ""


def stream_merge_json_batches(load):
    for request_id, pages in _load_runs(load).items():
        entry_ids = {
            _filter_by_type(_get_path(element, "entry_id"), str)
            for element in _concat_pages(pages)
        } - {None}
        n_malformed = list(pages.values()).count(None)
        yield request_id, len(pages), n_malformed, len(_concat_pages(pages)), len(
            entry_ids
        ), max(entry_ids, default=None)


def reconcile_json_batches(load):
    logged_counts = defaultdict(dict)
    for row in load("page_results"):
        logged_counts[row["request_id"]][row["page"]] = row["num_entries_exported"]
    for request_id, pages in _load_runs(load).items():
        for page in pages.keys() | logged_counts[request_id].keys():
            n_logged = logged_counts[request_id].get(page)
            n_stored = _length_or_none(pages.get(page))
            checks = {
                "missing_file": page not in pages,
                "unreadable": n_stored is None,
                "not_logged": n_logged is None,
                "count_differs": n_logged != n_stored,
            }
            yield request_id, page, n_logged, n_stored, next(
                filter(checks.get, checks), "ok"
            )


def find_repeated_entries(load):
    occurrences_by_key = defaultdict(list)
    for request_id, pages in _load_runs(load).items():
        for page, elements in pages.items():
            for element in elements or []:
                occurrences_by_key[
                    request_id, _filter_by_type(_get_path(element, "entry_id"), str)
                ].append((page, element))
    for (request_id, entry_id), occurrences in occurrences_by_key.items():
        pages, elements = zip(*occurrences)
        if entry_id is not None and len(occurrences) > 1:
            has_conflict = any(element != elements[0] for element in elements)
            yield request_id, entry_id, len(occurrences), min(pages), max(
                pages
            ), has_conflict


def find_leftover_batches(load):
    requests = _load_requests(load)
    page_log = _load_page_log(load)
    sizes_by_request = defaultdict(list)
    for row in load("json_batches"):
        sizes_by_request[row["request_id"]].append(len((row["content"] or "").encode()))
    complete_bundles = [
        row[:2] for row in manifest_catalog(load) if row[2] == "complete"
    ] + [
        (row["upload_id"], row["path"])
        for row in load("upload_files")
        if row["path"].endswith(".zip") and row["size_bytes"] > 0
    ]
    bundle_keys = {
        (upload_id, re.sub(r"\([1-9]\d*\)(\.zip)?$", r"\1", name))
        for upload_id, name in complete_bundles
    }
    for request_id, batch_sizes in sizes_by_request.items():
        pages, request, state = page_log[request_id], requests.get(request_id), None
        if pages:
            n_exported = sum(row["num_entries_exported"] for row in pages.values())
            reached_last_page = (
                pages[max(pages)]["pagination_next_page_after_value"] is None
            )
            state = (
                "finished" if reached_last_page or n_exported >= LIMIT else "running"
            )
            state = "gap" if len(pages) < max(pages) else state
        extension = (
            "" if _get_path(request, "output_settings.zip_output") is False else ".zip"
        )
        start_time = (
            pages[1]["search_start_time"].replace(":", "-") if 1 in pages else "never"
        )
        has_bundle = (
            _get_path(request, "upload_id"),
            f"export_entries_{start_time}{extension}",
        ) in bundle_keys
        yield request_id, len(batch_sizes), sum(
            batch_sizes
        ), state, has_bundle, has_bundle and state == "finished"


def batch_schema_drift(load):
    for request_id, pages in _load_runs(load).items():
        types_by_column = defaultdict(set)
        pages_by_column = defaultdict(set)
        for page, elements in pages.items():
            for element in elements or []:
                for name, value in _flatten_document(
                    _filter_by_type(element, dict) or {}
                ):
                    if value is not None:
                        types_by_column[name].add(KINDS[type(value)])
                        pages_by_column[name].add(page)
        for name, type_names in types_by_column.items():
            first_page = min(pages_by_column[name])
            is_late = any(
                page < first_page and pages[page] is not None for page in pages
            )
            if is_late or len(type_names) > 1:
                type_summary = ",".join(sorted(type_names)), _resolve_common_type(
                    type_names
                )
                yield request_id, name, is_late, first_page, len(
                    pages_by_column[name]
                ), *type_summary


def prepare_search_inputs(load):
    batch_types = {
        "json": "json",
        "parquet": "parquet",
        "csv": "parquet",
        None: "parquet",
    }

    def join_patterns(patterns):
        cleaned = [
            _strip_quotes(pattern) for pattern in patterns or [] if pattern is not None
        ]
        return "|".join(cleaned) if cleaned else None

    for request_id, request in _load_requests(load).items():
        search = request["search_settings"]
        if search and search["query"] is not None:
            query_fields = (
                _strip_quotes(search["query"]).replace("'", '"'),
                _parse_query(search["query"]) is not None,
            )
            patterns = join_patterns(search["required_include"]), join_patterns(
                search["required_exclude"]
            )
            batch_type = batch_types.get(
                _get_path(request, "output_settings.output_file_type")
            )
            yield request_id, *query_fields, *patterns, batch_type


def count_available_per_request(load):
    entries = load("entries")

    @cache
    def filter_entries(conditions):
        return [
            entry
            for entry in entries
            if all(_get_path(entry, path) == value for path, value in conditions)
        ]

    supported_paths = {
        "entry_type",
        "upload_id",
        "results.method.method_name",
        "results.material.formula",
    }
    for request_id, request in _load_requests(load).items():
        user, query = request["user_id"], _parse_query(
            _get_path(request, "search_settings.query")
        )
        scope = _get_path(request, "search_settings.owner")
        scope = "visible" if scope is None else scope
        if None in (user, query) or scope not in (
            "public",
            "visible",
            "shared",
            "user",
            "staging",
        ):
            continue
        if query.keys() <= supported_paths and all(
            type(value) is str for value in query.values()
        ):
            n_available = sum(
                in_scope(entry, scope, user)
                for entry in filter_entries(tuple(query.items()))
            )
            yield request_id, n_available, min(n_available, LIMIT), n_available > LIMIT


def assign_bundle_names(load):
    used_names = {
        (row["upload_id"], row["path"].split("/")[0]) for row in load("upload_files")
    }
    first_pages = (row for row in load("page_results") if row["page"] == 1)
    start_times = {row["request_id"]: row["search_start_time"] for row in first_pages}
    for request_id, request in _load_requests(load).items():
        if (upload_id := request["upload_id"]) is not None:
            base_name = "export_entries_" + start_times.get(
                request_id, "error"
            ).replace(":", "-")
            yield request_id, upload_id, base_name, _assign_unique_name(
                request, base_name, used_names
            )


def manifest_catalog(load):
    bundles = defaultdict(dict)
    for row in load("upload_files"):
        name, separator, member = row["path"].partition("/")
        if separator and name.startswith("export_entries_"):
            bundles[row["upload_id"], name][member] = row
    expected_types = {
        "num_entries_exported": int,
        "num_entries_available": int,
        "reached_max_entries_limit": bool,
        "user_input.user_id": str,
        "user_input.output_settings.output_file_type": str,
    }
    for bundle_key, members in bundles.items():
        manifest = _parse_json(members.get("metadata.json", {}).get("content"), dict)
        checks = {
            "no_manifest": "metadata.json" not in members,
            "unreadable": manifest is None,
            "failed": _get_path(manifest, "data.error_info") is not None,
            "no_data": not any(member.startswith("data.") for member in members),
        }
        size_bytes = sum(row["size_bytes"] for row in members.values())
        field_values = (
            _filter_by_type(_get_path(manifest, f"data.{path}"), field_type)
            for path, field_type in expected_types.items()
        )
        yield *bundle_key, next(
            filter(checks.get, checks), "complete"
        ), size_bytes, *field_values
