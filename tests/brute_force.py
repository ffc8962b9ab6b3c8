"""Sequential, row-at-a-time statement of the load rules, for checking the Spark jobs.

Lines are visited in landing order exactly as a single-threaded loader would
visit them; each line goes through project, condition, treatment, subject,
sample and counts in turn.
"""

from __future__ import annotations

import re

PANEL = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")
_INT = re.compile(r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$")


def parse_int(text):
    if text is None or not _INT.match(text):
        return None
    value = int(re.sub(r"[\s_]", "", text))
    return value if -(2**63) <= value < 2**63 else None


def blank(text):
    return "" if text is None else text


def load(lines, store=None):
    """Run the rules over ``lines`` (dicts with the feed's columns).

    ``store`` optionally holds existing tables as dicts.  Returns the new
    store contents, the rows added and the quarantine rows.
    """
    store = store or {}
    projects = set(store.get("projects", set()))
    conditions = dict(store.get("conditions", {}))
    treatments = dict(store.get("treatments", {}))
    subjects = dict(store.get("subjects", {}))
    samples = dict(store.get("samples", {}))
    counts = dict(store.get("cell_counts", {}))
    seen = set()
    added = {k: [] for k in ("projects", "conditions", "treatments", "subjects", "samples", "cell_counts")}
    rejected = []
    ordered = sorted(lines, key=lambda r: (r["received_at"], r["feed_file"], r["line_no"]))
    for row in ordered:
        project, cond, treat = blank(row["project"]), blank(row["condition"]), blank(row["treatment"])
        if project not in projects:
            projects.add(project)
            added["projects"].append(project)
        for name, table, key in ((cond, conditions, "conditions"), (treat, treatments, "treatments")):
            if name not in table:
                table[name] = max(table.values(), default=0) + 1
                added[key].append((table[name], name))
        subject, sample = blank(row["subject"]), blank(row["sample"])
        time = parse_int(row["time_from_treatment_start"])
        nums = [parse_int(row[c]) for c in PANEL]
        counts_ok = all(n is not None for n in nums)
        stored_before = sample in samples

        def reject(reason, counted):
            rejected.append((row["feed_file"], row["line_no"], subject, sample, reason, counted))

        if subject not in seen and subject not in subjects:
            age_text = row["age"]
            age = parse_int(age_text) if age_text else None
            if age_text and age is None:
                reject("age", True)
                continue
            seen.add(subject)
            sex = row["sex"] or None
            resp = row["response"] or None
            if (age is None or 0 < age < 150) and sex in (None, "M", "F", "O") and resp in (None, "yes", "no"):
                subjects[subject] = (project, conditions[cond], treatments[treat], age, sex, resp)
                added["subjects"].append(subject)
        elif subject not in seen:
            # Stored before this load: its first line with empty or integer age defines it here.
            age_text = row["age"]
            if age_text and parse_int(age_text) is None:
                reject("age", True)
                continue
            seen.add(subject)
        if subject not in subjects:
            reject("subject", True)
            continue
        if time is None:
            reject("time", True)
            continue
        valid = row["sample_type"] in ("PBMC", "WB") and time >= 0
        made_sample = False
        if not stored_before and valid:
            samples[sample] = (subject, row["sample_type"], time)
            added["samples"].append(sample)
            made_sample = True
        made_counts = False
        if sample in samples and counts_ok and sample not in counts:
            counts[sample] = tuple(nums)
            added["cell_counts"].append(sample)
            made_counts = True
        if made_counts or (made_sample and counts_ok):
            continue
        if not valid:
            reject("sample", not stored_before)
        elif not counts_ok:
            reject("counts", True)
        else:
            reject("repeat", False)
    return {
        "projects": projects,
        "conditions": conditions,
        "treatments": treatments,
        "subjects": subjects,
        "samples": samples,
        "cell_counts": counts,
        "added": added,
        "rejected": rejected,
    }
