from cleanledger.llm.worker_memory import remembered


def test_a_worker_remembers_for_one_operator_at_a_time():
    made = []

    def make(name):
        return lambda: made.append(name) or [name]

    first = remembered("a", make("a"))
    assert remembered("a", make("a")) is first and made == ["a"]
    assert remembered("b", make("b")) == ["b"]
    assert remembered("a", make("a")) is not first and made == ["a", "b", "a"]
